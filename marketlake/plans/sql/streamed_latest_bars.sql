-- The streamed bar table once the whole bar table has been read: the latest revision per cleaned symbol and ts.
WITH latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT * REPLACE (upper(trim(symbol)) AS symbol),
           row_number() OVER (PARTITION BY upper(trim(symbol)), ts ORDER BY loaded_at DESC, bar_id DESC) AS rn
    FROM bars) WHERE rn = 1)
SELECT symbol, ts, bar_id, close, volume, loaded_at FROM latest
