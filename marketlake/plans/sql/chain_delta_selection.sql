-- From the chain as of the latest quote time: per underlying the expiries nearest 7, 30 and 90 days,
-- and per chosen expiry and side the contracts nearest 0.10, 0.25 and 0.50 absolute delta.
WITH a AS (SELECT max(quote_ts) AS as_of FROM option_quotes),
q AS (SELECT * REPLACE (CASE WHEN upper(option_type) IN ('C', 'CALL') THEN 'C'
                              WHEN upper(option_type) IN ('P', 'PUT') THEN 'P' ELSE option_type END AS option_type)
      FROM option_quotes WHERE quote_ts <= (SELECT as_of FROM a)),
snap AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY underlying, expiration, strike, option_type
                                                     ORDER BY quote_ts DESC, quote_id DESC) AS rn FROM q) WHERE rn = 1),
d AS (SELECT * EXCLUDE (rn),
             CAST(floor(epoch(CAST(expiration AS TIMESTAMPTZ) - (SELECT as_of FROM a)) / 86400) AS INTEGER) AS dte FROM snap),
e AS (SELECT DISTINCT underlying, expiration, dte FROM d WHERE dte >= 0),
w AS (SELECT DISTINCT underlying, expiration FROM (
        SELECT e.*, row_number() OVER (PARTITION BY underlying, target ORDER BY abs(dte - target), expiration) AS rn
        FROM e CROSS JOIN (VALUES (7), (30), (90)) t(target)) WHERE rn = 1),
c AS (SELECT d.*, (bid + ask) / 2 AS mid, t.target_delta, abs(abs(delta) - t.target_delta) AS delta_dist, abs(ask - bid) AS spread
      FROM d JOIN w USING (underlying, expiration) CROSS JOIN (VALUES (0.10), (0.25), (0.50)) t(target_delta)
      WHERE option_type IN ('C', 'P') AND delta IS NOT NULL)
SELECT quote_ts, underlying, expiration, dte, option_type, strike, bid, ask, mid, delta, CAST(target_delta AS DOUBLE) AS target_delta,
       contract_id, implied_volatility, delta_dist, spread
FROM (SELECT *, row_number() OVER (PARTITION BY underlying, expiration, option_type, target_delta
                                   ORDER BY delta_dist, spread NULLS LAST, strike) AS r FROM c) WHERE r = 1
