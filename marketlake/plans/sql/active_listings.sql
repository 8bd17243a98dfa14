-- Active listings, first row per cleaned symbol.
SELECT symbol, coalesce(name, '') AS name, exchange, asset_type, ipo_date, status
FROM (SELECT * REPLACE (upper(trim(symbol)) AS symbol),
             row_number() OVER (PARTITION BY upper(trim(symbol)) ORDER BY listing_id) AS rn
      FROM listings WHERE lower(status) = 'active') WHERE rn = 1
