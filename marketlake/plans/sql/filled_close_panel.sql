-- Every symbol on every date of the shared calendar, filled forward then backward.
WITH latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT * REPLACE (upper(trim(symbol)) AS symbol),
           row_number() OVER (PARTITION BY upper(trim(symbol)), ts ORDER BY loaded_at DESC, bar_id DESC) AS rn
    FROM bars) WHERE rn = 1),
cal AS (SELECT DISTINCT ts FROM latest),
syms AS (SELECT DISTINCT symbol FROM latest),
g AS (SELECT s.symbol, c.ts, l.close FROM syms s CROSS JOIN cal c LEFT JOIN latest l ON l.symbol = s.symbol AND l.ts = c.ts)
SELECT symbol, ts,
       coalesce(last_value(close IGNORE NULLS) OVER (PARTITION BY symbol ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
                first_value(close IGNORE NULLS) OVER (PARTITION BY symbol ORDER BY ts ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)) AS close_filled
FROM g
