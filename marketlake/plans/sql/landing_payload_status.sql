-- Landing status and reason of every distinct payload, the first rule that applies winning.
WITH p AS (SELECT DISTINCT ON (payload_id) * FROM vendor_payloads),
k AS (SELECT *, trim(body) AS b,
        CASE WHEN try(json_type(body)) = 'OBJECT' THEN try(json_keys(body)) END AS keys,
        coalesce(try(json_type(body)) = 'ARRAY', false) AS is_array,
        CASE kind WHEN 'series_daily' THEN 'Time Series (Daily)' WHEN 'series_weekly' THEN 'Weekly Time Series'
                  WHEN 'series_monthly' THEN 'Monthly Time Series' END AS skey,
        coalesce(try(json_type(body, '$.option_chain')) = 'ARRAY' AND try(json_array_length(body, '$.option_chain')) > 0, false)
          OR coalesce(try(json_type(body, '$.data')) = 'ARRAY' AND try(json_array_length(body, '$.data')) > 0, false) AS has_records
      FROM p),
r AS (SELECT payload_id, symbol, kind, CASE
        WHEN b = '' THEN 'empty'
        WHEN kind = 'listing_csv' AND left(b, 1) IN ('{', '<') THEN 'not_csv'
        WHEN kind = 'listing_csv' THEN NULL
        WHEN keys IS NULL AND NOT (kind = 'profile' AND is_array) THEN 'not_object'
        WHEN keys IS NOT NULL AND (list_contains(keys, 'Note') OR list_contains(keys, 'Information') OR list_contains(keys, 'Error Message')) THEN 'vendor_note'
        WHEN skey IS NOT NULL AND NOT coalesce(list_contains(keys, skey), false) THEN 'missing_key'
        WHEN kind = 'chain' AND NOT has_records THEN 'missing_key'
      END AS reason FROM k)
SELECT payload_id, symbol, kind, CASE WHEN reason IS NULL THEN 'accepted' ELSE 'rejected' END AS status, reason FROM r
