-- Calendar days to expiry from the latest quote date and the term bucket, per live quote row.
WITH r AS (SELECT CAST(max(quote_ts) AS DATE) AS d FROM option_quotes),
t AS (SELECT quote_id, underlying, expiration, CAST(datediff('day', (SELECT d FROM r), expiration) AS INTEGER) AS days_to_exp
      FROM option_quotes)
SELECT *, CASE WHEN days_to_exp <= 18 THEN '1w' WHEN days_to_exp <= 60 THEN '1m' ELSE '3m' END AS bucket
FROM t WHERE days_to_exp >= 0
