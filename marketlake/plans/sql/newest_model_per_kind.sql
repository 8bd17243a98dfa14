-- Newest model per listed symbol and kind, plus a no-model row for listed symbols without any.
WITH syms AS (SELECT DISTINCT upper(trim(symbol)) AS symbol FROM listings),
m AS (SELECT * FROM (SELECT upper(trim(symbol)) AS symbol, model_kind, model_id, version,
             row_number() OVER (PARTITION BY upper(trim(symbol)), model_kind ORDER BY version DESC, model_id DESC) AS rn
      FROM model_registry) WHERE rn = 1)
SELECT s.symbol, m.model_kind, m.model_id, m.version, true AS has_model FROM syms s JOIN m USING (symbol)
UNION ALL
SELECT s.symbol, NULL, NULL, NULL, false FROM syms s WHERE s.symbol NOT IN (SELECT symbol FROM m)
