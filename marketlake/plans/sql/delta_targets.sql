-- Per underlying, expiry and side, the latest quotes nearest 0.10, 0.25 and 0.50 absolute delta.
WITH q AS (SELECT * REPLACE (CASE WHEN upper(option_type) IN ('C', 'CALL') THEN 'C'
                                   WHEN upper(option_type) IN ('P', 'PUT') THEN 'P' ELSE option_type END AS option_type)
           FROM option_quotes),
l AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY underlying, expiration, strike, option_type
                                                  ORDER BY quote_ts DESC, quote_id DESC) AS rn FROM q) WHERE rn = 1),
c AS (SELECT l.*, t.target_delta, abs(abs(delta) - t.target_delta) AS delta_dist, abs(ask - bid) AS spread
      FROM l, (VALUES (0.10), (0.25), (0.50)) t(target_delta)
      WHERE option_type IN ('C', 'P') AND delta IS NOT NULL)
SELECT underlying, expiration, option_type, CAST(target_delta AS DOUBLE) AS target_delta, strike, delta, delta_dist, spread
FROM (SELECT *, row_number() OVER (PARTITION BY underlying, expiration, option_type, target_delta
                                   ORDER BY delta_dist, spread NULLS LAST, strike) AS r FROM c) WHERE r = 1
