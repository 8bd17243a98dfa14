-- Log return per symbol over rows with a positive close.
WITH latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT * REPLACE (upper(trim(symbol)) AS symbol),
           row_number() OVER (PARTITION BY upper(trim(symbol)), ts ORDER BY loaded_at DESC, bar_id DESC) AS rn
    FROM bars) WHERE rn = 1)
SELECT symbol, ts, ln(close) - lag(ln(close)) OVER (PARTITION BY symbol ORDER BY ts) AS log_ret
FROM latest WHERE close > 0
