-- Five-row moving average of each flow series on its own dates, given two or more values.
WITH m AS (SELECT *, row_number() OVER () AS pos FROM macro_series),
f AS (SELECT name, ts, arg_max(value, pos) FILTER (WHERE value IS NOT NULL) AS value FROM m WHERE series = 'flow' GROUP BY name, ts)
SELECT name, ts, value,
       CASE WHEN count(value) OVER w >= 2 THEN avg(value) OVER w END AS flow_ma5
FROM f WINDOW w AS (PARTITION BY name ORDER BY ts ROWS BETWEEN 4 PRECEDING AND CURRENT ROW)
