-- One row per side-series key and timestamp with its last non-NULL value in file order.
WITH m AS (SELECT *, row_number() OVER () AS pos FROM macro_series)
SELECT series, name, ts, arg_max(value, pos) FILTER (WHERE value IS NOT NULL) AS value FROM m GROUP BY series, name, ts
