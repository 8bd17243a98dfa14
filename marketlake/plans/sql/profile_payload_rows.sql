-- Company profile fields of each distinct profile payload, from an object or from an array's first element.
WITH p AS (SELECT DISTINCT ON (payload_id) payload_id, symbol, body FROM vendor_payloads WHERE kind = 'profile'),
t AS (SELECT *, try(json_type(body)) AS jt FROM p),
obj AS (SELECT payload_id, symbol, body ->> '$.Sector' AS sector, body ->> '$.Name' AS name,
               body ->> '$.MarketCapitalization' AS mc, body ->> '$.PERatio' AS pe
        FROM t WHERE jt = 'OBJECT' AND NOT try(list_has_any(json_keys(body), ['Note', 'Information', 'Error Message']))),
arr AS (SELECT payload_id, symbol, body ->> '$[0].sector' AS sector, body ->> '$[0].companyName' AS name
        FROM t WHERE jt = 'ARRAY' AND try(json_array_length(body)) > 0)
SELECT payload_id, symbol, sector, name, CASE WHEN isfinite(try_cast(mc AS DOUBLE)) THEN try_cast(mc AS DOUBLE) END AS market_cap, CASE WHEN isfinite(try_cast(pe AS DOUBLE)) THEN try_cast(pe AS DOUBLE) END AS pe_ratio FROM obj
UNION ALL
SELECT payload_id, symbol, sector, name, NULL AS market_cap, NULL AS pe_ratio FROM arr
