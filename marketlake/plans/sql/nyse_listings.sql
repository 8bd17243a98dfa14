-- Listings on NYSE ignoring case, else any exchange containing it.
SELECT listing_id, exchange FROM listings
WHERE CASE WHEN (SELECT count(*) FROM listings WHERE lower(exchange) = 'nyse') > 0
           THEN lower(exchange) = 'nyse' ELSE contains(lower(exchange), 'nyse') END
