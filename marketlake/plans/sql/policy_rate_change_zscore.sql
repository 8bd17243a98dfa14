-- 21-change sample z-score of policy-rate moves per currency.
WITH r AS (SELECT name AS currency, ts, arg_max(value, file_row) FILTER (WHERE value IS NOT NULL) AS rate
           FROM (SELECT *, row_number() OVER () AS file_row FROM macro_series) WHERE series = 'policy_rate' GROUP BY 1, 2),
d AS (SELECT currency, ts, rate - lag(rate) OVER (PARTITION BY currency ORDER BY ts) AS d FROM r)
SELECT currency, ts, d,
  CASE WHEN count(d) OVER w = 21 AND stddev_samp(d) OVER w > 0 THEN (d - avg(d) OVER w) / stddev_samp(d) OVER w END AS z
FROM d WINDOW w AS (PARTITION BY currency ORDER BY ts ROWS 20 PRECEDING)
