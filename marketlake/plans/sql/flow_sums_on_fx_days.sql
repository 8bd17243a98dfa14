-- 5 and 21-day sums of ETF flows and option notional on the FX calendar, missing days as 0.
WITH ticks AS (
  SELECT * FROM (SELECT *, coalesce(CAST(CASE
      WHEN regexp_full_match(trim(quote_time), '\d{4}-\d{2}-\d{2}') THEN try_strptime(trim(quote_time), '%Y-%m-%d')
      WHEN regexp_full_match(trim(quote_time), '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(trim(quote_time), '%Y-%m-%d %H:%M:%S')
    END AS TIMESTAMPTZ), CASE
      WHEN regexp_full_match(trim(quote_time), '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z') THEN try_strptime(replace(trim(quote_time), 'Z', '+00:00'), '%Y-%m-%dT%H:%M:%S%z')
      WHEN regexp_full_match(trim(quote_time), '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}[+-]\d{2}:\d{2}') THEN try_strptime(trim(quote_time), '%Y-%m-%dT%H:%M:%S%z')
    END) AS ts FROM fx_ticks) WHERE ts IS NOT NULL),
cal AS (SELECT DISTINCT CAST(ts AS DATE) AS day FROM ticks),
m AS (SELECT *, row_number() OVER () AS pos FROM macro_series),
etf AS (SELECT name, CAST(ts AS DATE) AS day, arg_max(value, pos) FILTER (WHERE value IS NOT NULL) AS value FROM m WHERE series = 'flow' GROUP BY name, CAST(ts AS DATE)),
opt AS (SELECT 'option_notional' AS name, CAST(trade_date AS DATE) AS day, sum(notional) AS value
        FROM option_flow GROUP BY CAST(trade_date AS DATE)),
fl AS (SELECT * FROM etf UNION ALL SELECT * FROM opt),
g AS (SELECT n.name, c.day, coalesce(fl.value, 0) AS v FROM (SELECT DISTINCT name FROM fl) n CROSS JOIN cal c
      LEFT JOIN fl ON fl.name = n.name AND fl.day = c.day)
SELECT name, day AS ts,
       CASE WHEN row_number() OVER o >= 5 THEN sum(v) OVER (PARTITION BY name ORDER BY day ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) END AS sum_5,
       CASE WHEN row_number() OVER o >= 21 THEN sum(v) OVER (PARTITION BY name ORDER BY day ROWS BETWEEN 20 PRECEDING AND CURRENT ROW) END AS sum_21
FROM g WINDOW o AS (PARTITION BY name ORDER BY day)
