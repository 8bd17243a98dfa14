-- The bar table after every row is merged: per cleaned symbol and ts, the latest loaded_at wins, then the largest bar_id.
WITH latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT * REPLACE (upper(trim(symbol)) AS symbol),
           row_number() OVER (PARTITION BY upper(trim(symbol)), ts ORDER BY loaded_at DESC, bar_id DESC) AS rn
    FROM bars) WHERE rn = 1)
SELECT symbol, ts, bar_id, open, high, low, close, adjusted_close, volume, loaded_at FROM latest
