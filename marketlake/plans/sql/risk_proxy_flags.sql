-- 1 where the risk proxy's mean log return over the last 21 (63) rows, rounded to 12 decimals,
-- is positive after warm-up.
WITH m AS (SELECT *, row_number() OVER () AS pos FROM macro_series),
r AS (SELECT ts, arg_max(value, pos) FILTER (WHERE value IS NOT NULL) AS v FROM m WHERE series = 'risk_proxy' GROUP BY ts),
l AS (SELECT ts, coalesce(CASE WHEN lag(v) OVER o <> 0 AND v / lag(v) OVER o > 0 THEN ln(v / lag(v) OVER o) END, 0) AS r,
             row_number() OVER o AS i
      FROM r WINDOW o AS (ORDER BY ts))
SELECT ts,
       CASE WHEN i > 21 AND round(avg(r) OVER (ORDER BY ts ROWS BETWEEN 20 PRECEDING AND CURRENT ROW), 12) > 0 THEN 1 ELSE 0 END AS risk_on_21,
       CASE WHEN i > 63 AND round(avg(r) OVER (ORDER BY ts ROWS BETWEEN 62 PRECEDING AND CURRENT ROW), 12) > 0 THEN 1 ELSE 0 END AS risk_on_63
FROM l
