-- Daily simple return per symbol on its own dates, NULL prices padded forward first.
WITH latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT * REPLACE (upper(trim(symbol)) AS symbol),
           row_number() OVER (PARTITION BY upper(trim(symbol)), ts ORDER BY loaded_at DESC, bar_id DESC) AS rn
    FROM bars) WHERE rn = 1),
padded AS (
  SELECT symbol, ts, last_value(close IGNORE NULLS) OVER (PARTITION BY symbol ORDER BY ts
         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS c
  FROM latest)
SELECT symbol, ts,
       CASE WHEN lag(c) OVER w <> 0 THEN c / lag(c) OVER w - 1 END AS ret
FROM padded WINDOW w AS (PARTITION BY symbol ORDER BY ts)
