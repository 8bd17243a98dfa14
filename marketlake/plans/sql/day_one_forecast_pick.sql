-- Per symbol's newest version, the forecast of the first kind that scores in the order sequence, tree_a, tree_b.
WITH latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT * REPLACE (upper(trim(symbol)) AS symbol),
           row_number() OVER (PARTITION BY upper(trim(symbol)), ts ORDER BY loaded_at DESC, bar_id DESC) AS rn
    FROM bars) WHERE rn = 1),
win AS (SELECT symbol, list(adjusted_close ORDER BY ts) AS p, max(ts) AS last_ts
        FROM (SELECT symbol, ts, adjusted_close, row_number() OVER (PARTITION BY symbol ORDER BY ts DESC) AS rn
              FROM latest WHERE adjusted_close IS NOT NULL) WHERE rn <= 60
        GROUP BY symbol HAVING count(*) = 60),
reg AS (SELECT * REPLACE (upper(trim(symbol)) AS symbol) FROM model_registry),
v AS (SELECT symbol, max(version) AS version FROM reg GROUP BY symbol),
mk AS (SELECT * FROM (SELECT r.*, row_number() OVER (PARTITION BY r.symbol, r.model_kind ORDER BY r.model_id DESC) AS rn
                      FROM reg r JOIN v USING (symbol, version))
       WHERE rn = 1 AND len(weights) = 61),
s AS (SELECT mk.symbol, mk.model_kind, scale_min + (list_dot_product(weights[1:60], list_transform(p, lambda v: (v - scale_min) / (scale_max - scale_min))) + weights[61]) * (scale_max - scale_min) AS forecast,
             CASE mk.model_kind WHEN 'sequence' THEN 1 WHEN 'tree_a' THEN 2 WHEN 'tree_b' THEN 3 END AS o
      FROM mk JOIN win USING (symbol))
SELECT symbol, arg_min(forecast, o) AS forecast, arg_min(model_kind, o) AS source
FROM s WHERE forecast IS NOT NULL AND o IS NOT NULL GROUP BY symbol
