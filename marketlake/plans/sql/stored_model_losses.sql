-- Mean squared error of every stored sequence model on its symbol's train and validation samples,
-- features and label scaled by the model's own bounds.
WITH latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT * REPLACE (upper(trim(symbol)) AS symbol),
           row_number() OVER (PARTITION BY upper(trim(symbol)), ts ORDER BY loaded_at DESC, bar_id DESC) AS rn
    FROM bars) WHERE rn = 1),
prices AS (SELECT symbol, ts, last_value(adjusted_close IGNORE NULLS) OVER (PARTITION BY symbol ORDER BY ts
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS price FROM latest),
s AS (SELECT symbol, ts, price, row_number() OVER (PARTITION BY symbol ORDER BY ts) - 1 AS i,
             count(*) OVER (PARTITION BY symbol) AS n
      FROM prices WHERE price IS NOT NULL),
w AS (SELECT symbol, ts, i, n,
             list(price) OVER (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 60 PRECEDING AND 1 PRECEDING) AS features,
             lead(price, 1) OVER (PARTITION BY symbol ORDER BY ts) AS label
      FROM s),
samples AS (SELECT symbol, ts, features, label FROM w WHERE i >= 60 AND i + 1 < n),
split AS (SELECT *, CASE WHEN row_number() OVER (PARTITION BY symbol ORDER BY ts) <= floor(0.8 * count(*) OVER (PARTITION BY symbol))
                         THEN 'train' ELSE 'validation' END AS split FROM samples),
m AS (SELECT model_id, upper(trim(symbol)) AS symbol, weights, scale_min AS lo, scale_max AS hi
      FROM model_registry WHERE model_kind = 'sequence' AND len(weights) = 61),
e AS (SELECT model_id, symbol, split,
             list_dot_product(weights[1:60], list_transform(features, lambda v: (v - lo) / (hi - lo))) + weights[61]
             - (label - lo) / (hi - lo) AS err
      FROM m JOIN split USING (symbol))
SELECT model_id, symbol, split, avg(err * err) AS mse, count(*) AS n FROM e GROUP BY model_id, symbol, split
