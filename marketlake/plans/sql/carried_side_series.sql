-- Side series on their own timestamps with the latest non-NULL value carried forward.
WITH m AS (SELECT *, row_number() OVER () AS pos FROM macro_series),
d AS (SELECT series, name, ts, arg_max(value, pos) FILTER (WHERE value IS NOT NULL) AS value FROM m GROUP BY series, name, ts)
SELECT series, name, ts, value,
       last_value(value IGNORE NULLS) OVER (PARTITION BY series, name ORDER BY ts
         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS value_filled
FROM d
