-- Volume and open interest per underlying over unexpired distinct quotes.
WITH q AS (SELECT DISTINCT ON (quote_id) * FROM option_quotes),
live AS (SELECT *, CAST(datediff('day', (SELECT CAST(max(quote_ts) AS DATE) FROM option_quotes), expiration) AS INTEGER) AS days_to_exp
         FROM q WHERE datediff('day', (SELECT CAST(max(quote_ts) AS DATE) FROM option_quotes), expiration) >= 0)
SELECT underlying, CAST(coalesce(sum(volume), 0) AS BIGINT) AS volume_sum,
       CAST(coalesce(sum(open_interest), 0) AS BIGINT) AS open_interest_sum
FROM live GROUP BY underlying
