-- Active NYSE (else containing NYSE) technology symbols.
WITH fl AS (SELECT * FROM (SELECT * REPLACE (upper(trim(symbol)) AS symbol),
                     row_number() OVER (PARTITION BY upper(trim(symbol)) ORDER BY listing_id) AS rn FROM listings) WHERE rn = 1),
act AS (SELECT * FROM fl WHERE lower(status) = 'active'),
ex AS (SELECT * FROM act WHERE CASE WHEN (SELECT count(*) FROM act WHERE lower(exchange) = 'nyse') > 0
                                    THEN lower(exchange) = 'nyse' ELSE contains(lower(exchange), 'nyse') END)
SELECT symbol, name, exchange, status FROM ex
WHERE symbol IN (SELECT upper(trim(symbol)) FROM sector_map WHERE lower(trim(sector)) = 'technology')
