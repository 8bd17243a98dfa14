-- The 60 latest non-NULL adjusted closes per symbol.
WITH latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT * REPLACE (upper(trim(symbol)) AS symbol),
           row_number() OVER (PARTITION BY upper(trim(symbol)), ts ORDER BY loaded_at DESC, bar_id DESC) AS rn
    FROM bars) WHERE rn = 1),
r AS (SELECT symbol, ts, adjusted_close, CAST(row_number() OVER (PARTITION BY symbol ORDER BY ts DESC) AS INTEGER) AS rn
      FROM latest WHERE adjusted_close IS NOT NULL)
SELECT * FROM r WHERE rn <= 60
