-- Padded adjusted closes scaled to [0, 1] by each symbol's own minimum and maximum.
WITH latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT * REPLACE (upper(trim(symbol)) AS symbol),
           row_number() OVER (PARTITION BY upper(trim(symbol)), ts ORDER BY loaded_at DESC, bar_id DESC) AS rn
    FROM bars) WHERE rn = 1),
prices AS (SELECT symbol, ts, last_value(adjusted_close IGNORE NULLS) OVER (PARTITION BY symbol ORDER BY ts
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS price FROM latest),
bounds AS (SELECT symbol, min(price) AS lo, max(price) AS hi FROM prices GROUP BY symbol),
scaled AS (SELECT p.symbol, p.ts, p.price,
                  CASE WHEN p.price IS NULL THEN NULL WHEN b.hi = b.lo THEN 0.0 ELSE (p.price - b.lo) / (b.hi - b.lo) END AS scaled,
                  b.lo, b.hi
           FROM prices p JOIN bounds b USING (symbol))
SELECT symbol, ts, price, scaled, lo, hi FROM scaled
