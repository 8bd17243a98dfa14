-- One flat row per record of each distinct chain payload, Greeks nested or flat.
WITH p AS (SELECT DISTINCT ON (payload_id) payload_id, body FROM vendor_payloads WHERE kind = 'chain'),
o AS (SELECT payload_id, body FROM p WHERE try(json_type(body)) = 'OBJECT'),
r AS (SELECT payload_id,
             CASE WHEN json_type(body, '$.option_chain') = 'ARRAY' AND json_array_length(body, '$.option_chain') > 0
                  THEN json_extract(body, '$.option_chain')
                  WHEN json_type(body, '$.data') = 'ARRAY' THEN json_extract(body, '$.data') END AS recs
      FROM o),
e AS (SELECT payload_id, recs, unnest(range(CAST(json_array_length(recs) AS BIGINT))) AS pos FROM r WHERE recs IS NOT NULL),
x AS (SELECT payload_id, pos, json_extract(recs, '$[' || pos || ']') AS rec FROM e),
g AS (SELECT *, coalesce(json_type(rec, '$.greeks') = 'OBJECT', false) AS nested FROM x),
t AS (SELECT payload_id, pos, rec ->> '$.contractID' AS contract_id, rec ->> '$.symbol' AS symbol,
             CAST(try_strptime(rec ->> '$.expiration', '%Y-%m-%d') AS DATE) AS expiration,
             rec ->> '$.strike' AS k, rec ->> '$.type' AS option_type, rec ->> '$.bid' AS b, rec ->> '$.ask' AS a,
             rec ->> '$.volume' AS v, rec ->> '$.open_interest' AS oi,
             CASE WHEN nested THEN rec ->> '$.greeks.delta' ELSE rec ->> '$.delta' END AS dl,
             CASE WHEN nested THEN rec ->> '$.greeks.gamma' ELSE rec ->> '$.gamma' END AS gm,
             CASE WHEN nested THEN rec ->> '$.greeks.implied_volatility' ELSE rec ->> '$.implied_volatility' END AS iv
      FROM g)
SELECT payload_id, pos, contract_id, symbol, expiration, CASE WHEN isfinite(try_cast(k AS DOUBLE)) THEN try_cast(k AS DOUBLE) END AS strike, option_type, CASE WHEN isfinite(try_cast(b AS DOUBLE)) THEN try_cast(b AS DOUBLE) END AS bid, CASE WHEN isfinite(try_cast(a AS DOUBLE)) THEN try_cast(a AS DOUBLE) END AS ask,
       CAST(trunc(CASE WHEN isfinite(try_cast(v AS DOUBLE)) THEN try_cast(v AS DOUBLE) END) AS BIGINT) AS volume, CAST(trunc(CASE WHEN isfinite(try_cast(oi AS DOUBLE)) THEN try_cast(oi AS DOUBLE) END) AS BIGINT) AS open_interest,
       CASE WHEN isfinite(try_cast(dl AS DOUBLE)) THEN try_cast(dl AS DOUBLE) END AS delta, CASE WHEN isfinite(try_cast(gm AS DOUBLE)) THEN try_cast(gm AS DOUBLE) END AS gamma, CASE WHEN isfinite(try_cast(iv AS DOUBLE)) THEN try_cast(iv AS DOUBLE) END AS implied_volatility
FROM t
