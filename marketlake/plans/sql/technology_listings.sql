-- Listings whose cleaned symbol is mapped to the technology sector.
SELECT listing_id, symbol FROM listings
WHERE upper(trim(symbol)) IN (SELECT upper(trim(symbol)) FROM sector_map WHERE lower(trim(sector)) = 'technology')
