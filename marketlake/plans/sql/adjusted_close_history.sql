-- Adjusted closes from 2020-01-01 up to 2024-01-01, padded forward within the range.
WITH latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT * REPLACE (upper(trim(symbol)) AS symbol),
           row_number() OVER (PARTITION BY upper(trim(symbol)), ts ORDER BY loaded_at DESC, bar_id DESC) AS rn
    FROM bars) WHERE rn = 1)
SELECT symbol, ts, last_value(adjusted_close IGNORE NULLS) OVER (PARTITION BY symbol ORDER BY ts
       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS price
FROM latest WHERE ts >= TIMESTAMPTZ '2020-01-01 00:00:00+00' AND ts < TIMESTAMPTZ '2024-01-01 00:00:00+00'
