-- 50-row population z-score of close with at least 10 values.
WITH latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT * REPLACE (upper(trim(symbol)) AS symbol),
           row_number() OVER (PARTITION BY upper(trim(symbol)), ts ORDER BY loaded_at DESC, bar_id DESC) AS rn
    FROM bars) WHERE rn = 1),
s AS (
  SELECT symbol, ts, close,
         avg(close) OVER w AS m, stddev_pop(close) OVER w AS sd, count(close) OVER w AS n
  FROM latest WINDOW w AS (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 49 PRECEDING AND CURRENT ROW))
SELECT symbol, ts, close,
       CASE WHEN n >= 10 AND sd > 0 THEN (close - m) / sd END AS z,
       coalesce(abs(CASE WHEN n >= 10 AND sd > 0 THEN (close - m) / sd END) > 4, false) AS outlier
FROM s
