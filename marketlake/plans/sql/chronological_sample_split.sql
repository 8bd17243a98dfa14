-- The first floor(0.8 m) of each symbol's m samples are train, the rest validation.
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
           FROM prices p JOIN bounds b USING (symbol)),
s AS (SELECT symbol, ts, scaled, row_number() OVER (PARTITION BY symbol ORDER BY ts) - 1 AS i,
                count(*) OVER (PARTITION BY symbol) AS n
         FROM scaled WHERE scaled IS NOT NULL),
w AS (SELECT symbol, ts, i, n,
             list(scaled) OVER (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 60 PRECEDING AND 1 PRECEDING) AS features,
             lead(scaled, 1) OVER (PARTITION BY symbol ORDER BY ts) AS label
      FROM s),
samples AS (SELECT symbol, ts, features, label FROM w WHERE i >= 60 AND i + 1 < n)
SELECT symbol, ts,
       CASE WHEN row_number() OVER (PARTITION BY symbol ORDER BY ts) <= floor(0.8 * count(*) OVER (PARTITION BY symbol))
            THEN 'train' ELSE 'validation' END AS split
FROM samples
