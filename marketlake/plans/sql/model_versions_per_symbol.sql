-- Distinct model versions per symbol.
SELECT upper(trim(symbol)) AS symbol, count(DISTINCT version) AS n_versions FROM model_registry GROUP BY 1
