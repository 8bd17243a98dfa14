-- Listings whose symbol or name contains 'vale' ignoring case.
SELECT listing_id, symbol, name FROM listings
WHERE contains(lower(symbol), 'vale') OR coalesce(contains(lower(name), 'vale'), false)
