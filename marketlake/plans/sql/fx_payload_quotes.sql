-- The realtime exchange-rate object of each distinct FX-quote payload.
WITH p AS (SELECT DISTINCT ON (payload_id) payload_id, body FROM vendor_payloads WHERE kind = 'fx_quote'),
o AS (SELECT payload_id, try(json_extract(body, '$."Realtime Currency Exchange Rate"')) AS q
      FROM p WHERE try(json_type(body)) = 'OBJECT'),
t AS (SELECT payload_id, q ->> '$."1. From_Currency Code"' AS from_ccy, q ->> '$."3. To_Currency Code"' AS to_ccy,
             q ->> '$."5. Exchange Rate"' AS r, q ->> '$."6. Last Refreshed"' AS lr
      FROM o WHERE json_type(q) = 'OBJECT')
SELECT payload_id, from_ccy, to_ccy, CASE WHEN isfinite(try_cast(r AS DOUBLE)) THEN try_cast(r AS DOUBLE) END AS rate, try_strptime(lr, '%Y-%m-%d %H:%M:%S') AS refreshed FROM t
