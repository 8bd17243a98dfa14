-- One listing row per non-empty data line of each distinct listing CSV payload with the standard header.
WITH p AS (SELECT DISTINCT ON (payload_id) payload_id, body FROM vendor_payloads WHERE kind = 'listing_csv'),
h AS (SELECT payload_id, regexp_split_to_array(body, '\r?\n') AS lines FROM p
      WHERE starts_with(ltrim(body, ' '), 'symbol,name,exchange,assetType,ipoDate,delistingDate,status')),
l AS (SELECT payload_id, unnest(lines) AS text, generate_subscripts(lines, 1) - 1 AS line FROM h),
f AS (SELECT payload_id, line, string_split(text, ',') AS c FROM l WHERE line > 0 AND trim(text) <> '')
SELECT payload_id, CAST(line AS INTEGER) AS line, c[1] AS symbol, c[2] AS name, c[3] AS exchange, c[4] AS asset_type,
       CAST(try_strptime(c[5], '%Y-%m-%d') AS DATE) AS ipo_date, CAST(try_strptime(c[6], '%Y-%m-%d') AS DATE) AS delisting_date,
       c[7] AS status
FROM f
