-- Display label per symbol with bars.
WITH fl AS (SELECT * FROM (SELECT * REPLACE (upper(trim(symbol)) AS symbol),
                     row_number() OVER (PARTITION BY upper(trim(symbol)) ORDER BY listing_id) AS rn FROM listings) WHERE rn = 1)
SELECT s.symbol, CASE WHEN fl.name IS NOT NULL AND trim(fl.name) <> '' THEN s.symbol || ' (' || fl.name || ')' ELSE s.symbol END AS label
FROM (SELECT DISTINCT upper(trim(symbol)) AS symbol FROM bars) s LEFT JOIN fl USING (symbol)
