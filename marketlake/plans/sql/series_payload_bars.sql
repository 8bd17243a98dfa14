-- One bar row per distinct series payload and date key, fields parsed from their numbered text.
WITH p AS (SELECT DISTINCT ON (payload_id) payload_id, symbol, kind, body FROM vendor_payloads
           WHERE kind IN ('series_daily', 'series_weekly', 'series_monthly')),
k AS (SELECT *, CASE kind WHEN 'series_daily' THEN 'Time Series (Daily)' WHEN 'series_weekly' THEN 'Weekly Time Series'
                          ELSE 'Monthly Time Series' END AS skey FROM p),
o AS (SELECT payload_id, symbol, replace(kind, 'series_', '') AS interval, try(json_extract(body, '$."' || skey || '"')) AS rec
      FROM k WHERE try(json_type(body)) = 'OBJECT' AND try(list_contains(json_keys(body), skey))),
d AS (SELECT payload_id, symbol, interval, rec, unnest(json_keys(rec)) AS dkey FROM o WHERE json_type(rec) = 'OBJECT'),
f AS (SELECT payload_id, symbol, interval, dkey, json_extract(rec, '$."' || dkey || '"') AS x FROM d),
t AS (SELECT payload_id, symbol, interval, CAST(try_strptime(dkey, '%Y-%m-%d') AS DATE) AS ts,
             x ->> '$."1. open"' AS o, x ->> '$."2. high"' AS h, x ->> '$."3. low"' AS l, x ->> '$."4. close"' AS c,
             x ->> '$."5. adjusted close"' AS ac, coalesce(x ->> '$."5. volume"', x ->> '$."6. volume"') AS v,
             x ->> '$."7. dividend amount"' AS dv, x ->> '$."8. split coefficient"' AS sc FROM f)
SELECT payload_id, symbol, interval, ts,
       CASE WHEN isfinite(try_cast(o AS DOUBLE)) THEN try_cast(o AS DOUBLE) END AS open, CASE WHEN isfinite(try_cast(h AS DOUBLE)) THEN try_cast(h AS DOUBLE) END AS high, CASE WHEN isfinite(try_cast(l AS DOUBLE)) THEN try_cast(l AS DOUBLE) END AS low, CASE WHEN isfinite(try_cast(c AS DOUBLE)) THEN try_cast(c AS DOUBLE) END AS close,
       CASE WHEN isfinite(try_cast(ac AS DOUBLE)) THEN try_cast(ac AS DOUBLE) END AS adjusted_close, CAST(trunc(CASE WHEN isfinite(try_cast(v AS DOUBLE)) THEN try_cast(v AS DOUBLE) END) AS BIGINT) AS volume,
       CASE WHEN isfinite(try_cast(dv AS DOUBLE)) THEN try_cast(dv AS DOUBLE) END AS dividend_amount, CASE WHEN isfinite(try_cast(sc AS DOUBLE)) THEN try_cast(sc AS DOUBLE) END AS split_coefficient
FROM t
