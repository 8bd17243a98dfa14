-- Rolling 21 and 63-date correlation of each pair's daily log return with each cross-asset series'
-- log return, the series carried forward onto the FX dates.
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
                         THEN ln(price / lag(price) OVER (PARTITION BY pair ORDER BY ts)) END AS r FROM filled),
cal AS (SELECT DISTINCT CAST(ts AS DATE) AS day FROM rets),
m AS (SELECT *, row_number() OVER () AS pos FROM macro_series),
d AS (SELECT name, CAST(ts AS DATE) AS day, arg_max(value, pos) FILTER (WHERE value IS NOT NULL) AS value
      FROM m WHERE series = 'cross_asset' GROUP BY name, CAST(ts AS DATE)),
g AS (SELECT k.name, c.day, d.value FROM (SELECT DISTINCT name FROM d) k CROSS JOIN cal c
      LEFT JOIN d ON d.name = k.name AND d.day = c.day),
f AS (SELECT name, day, last_value(value IGNORE NULLS) OVER (PARTITION BY name ORDER BY day
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS v FROM g),
a AS (SELECT name AS asset, day, CASE WHEN v / lag(v) OVER o > 0 THEN ln(v / lag(v) OVER o) END AS ar
      FROM f WINDOW o AS (PARTITION BY name ORDER BY day)),
j AS (SELECT r.pair, a.asset, r.ts, r.r, a.ar FROM rets r JOIN a ON a.day = CAST(r.ts AS DATE))
SELECT pair, asset, ts,
       CASE WHEN regr_count(r, ar) OVER w21 = 21 AND regr_sxx(r, ar) OVER w21 > 0 AND regr_syy(r, ar) OVER w21 > 0
            THEN corr(r, ar) OVER w21 END AS corr_21,
       CASE WHEN regr_count(r, ar) OVER w63 = 63 AND regr_sxx(r, ar) OVER w63 > 0 AND regr_syy(r, ar) OVER w63 > 0
            THEN corr(r, ar) OVER w63 END AS corr_63
FROM j WINDOW w21 AS (PARTITION BY pair, asset ORDER BY ts ROWS BETWEEN 20 PRECEDING AND CURRENT ROW),
              w63 AS (PARTITION BY pair, asset ORDER BY ts ROWS BETWEEN 62 PRECEDING AND CURRENT ROW)
