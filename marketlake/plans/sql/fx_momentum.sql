-- Sums of 5, 21 and 63 daily log returns per pair, full windows only.
WITH ticks AS (
  SELECT * FROM (SELECT *, coalesce(CAST(CASE
      WHEN regexp_full_match(trim(quote_time), '\d{4}-\d{2}-\d{2}') THEN try_strptime(trim(quote_time), '%Y-%m-%d')
      WHEN regexp_full_match(trim(quote_time), '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(trim(quote_time), '%Y-%m-%d %H:%M:%S')
    END AS TIMESTAMPTZ), CASE
      WHEN regexp_full_match(trim(quote_time), '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z') THEN try_strptime(replace(trim(quote_time), 'Z', '+00:00'), '%Y-%m-%dT%H:%M:%S%z')
      WHEN regexp_full_match(trim(quote_time), '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}[+-]\d{2}:\d{2}') THEN try_strptime(trim(quote_time), '%Y-%m-%dT%H:%M:%S%z')
    END) AS ts FROM fx_ticks) WHERE ts IS NOT NULL),
norm AS (SELECT upper(replace(pair, '/', '')) AS pair, ts, tick_id, coalesce(mid, (bid + ask) / 2) AS price FROM ticks),
daily AS (SELECT pair, CAST(date_trunc('day', ts) AS TIMESTAMPTZ) AS ts,
                 arg_max(price, (ts, tick_id)) FILTER (WHERE price IS NOT NULL) AS price
          FROM norm WHERE regexp_full_match(pair, '[A-Z]{6}') GROUP BY 1, 2),
days AS (SELECT DISTINCT ts FROM daily),
grid AS (SELECT p.pair, d.ts, x.price FROM (SELECT DISTINCT pair FROM daily) p CROSS JOIN days d
         LEFT JOIN daily x ON x.pair = p.pair AND x.ts = d.ts),
filled AS (SELECT pair, ts, last_value(price IGNORE NULLS) OVER (PARTITION BY pair ORDER BY ts
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS price FROM grid),
rets AS (SELECT pair, ts, CASE WHEN price / lag(price) OVER (PARTITION BY pair ORDER BY ts) > 0
                         THEN ln(price / lag(price) OVER (PARTITION BY pair ORDER BY ts)) END AS r FROM filled)
SELECT pair, ts,
  CASE WHEN count(r) OVER w5 = 5 THEN sum(r) OVER w5 END AS mom_5,
  CASE WHEN count(r) OVER w21 = 21 THEN sum(r) OVER w21 END AS mom_21,
  CASE WHEN count(r) OVER w63 = 63 THEN sum(r) OVER w63 END AS mom_63
FROM rets WINDOW w5 AS (PARTITION BY pair ORDER BY ts ROWS 4 PRECEDING),
                 w21 AS (PARTITION BY pair ORDER BY ts ROWS 20 PRECEDING),
                 w63 AS (PARTITION BY pair ORDER BY ts ROWS 62 PRECEDING)
