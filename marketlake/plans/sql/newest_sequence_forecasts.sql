-- One-step forecast of each symbol's newest sequence model on its 60 latest adjusted closes, unscaled.
WITH latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT * REPLACE (upper(trim(symbol)) AS symbol),
           row_number() OVER (PARTITION BY upper(trim(symbol)), ts ORDER BY loaded_at DESC, bar_id DESC) AS rn
    FROM bars) WHERE rn = 1),
win AS (SELECT symbol, list(adjusted_close ORDER BY ts) AS p, max(ts) AS last_ts
        FROM (SELECT symbol, ts, adjusted_close, row_number() OVER (PARTITION BY symbol ORDER BY ts DESC) AS rn
              FROM latest WHERE adjusted_close IS NOT NULL) WHERE rn <= 60
        GROUP BY symbol HAVING count(*) = 60),
m AS (SELECT * FROM (SELECT upper(trim(symbol)) AS symbol, model_id, weights, scale_min, scale_max,
             row_number() OVER (PARTITION BY upper(trim(symbol)) ORDER BY version DESC, model_id DESC) AS rn
      FROM model_registry WHERE model_kind = 'sequence' AND len(weights) = 61) WHERE rn = 1)
SELECT m.symbol, m.model_id, w.last_ts, scale_min + (list_dot_product(weights[1:60], list_transform(p, lambda v: (v - scale_min) / (scale_max - scale_min))) + weights[61]) * (scale_max - scale_min) AS forecast
FROM m JOIN win w USING (symbol)
