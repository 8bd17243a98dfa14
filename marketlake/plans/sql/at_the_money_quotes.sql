-- The ATM quote per underlying and expiration: delta nearest 0.5, else strike nearest the median.
WITH q AS (SELECT DISTINCT ON (quote_id) * FROM option_quotes),
live AS (SELECT *, CAST(datediff('day', (SELECT CAST(max(quote_ts) AS DATE) FROM option_quotes), expiration) AS INTEGER) AS days_to_exp
         FROM q WHERE datediff('day', (SELECT CAST(max(quote_ts) AS DATE) FROM option_quotes), expiration) >= 0),
g AS (SELECT underlying, expiration, count(delta) AS nd, median(strike) AS med FROM live GROUP BY 1, 2),
s AS (SELECT l.*, CASE WHEN g.nd > 0 THEN abs(abs(l.delta) - 0.5) ELSE abs(l.strike - g.med) END AS score
      FROM live l JOIN g USING (underlying, expiration) WHERE g.nd = 0 OR l.delta IS NOT NULL)
SELECT underlying, expiration, quote_id, strike, implied_volatility, delta, gamma, vega, theta, rho
FROM (SELECT *, row_number() OVER (PARTITION BY underlying, expiration ORDER BY score, quote_id) AS rn FROM s) WHERE rn = 1
