-- One-month implied volatility per underlying and day, and where it stands in the range seen so far.
WITH q AS (SELECT DISTINCT ON (quote_id) * REPLACE (CASE WHEN upper(option_type) IN ('C', 'CALL') THEN 'C' WHEN upper(option_type) IN ('P', 'PUT') THEN 'P' ELSE option_type END AS option_type),
             CAST(quote_ts AS DATE) AS day FROM option_quotes),
last AS (SELECT * FROM q WHERE datediff('day', day, expiration) BETWEEN 19 AND 60
         QUALIFY row_number() OVER (PARTITION BY underlying, day, expiration, strike, option_type ORDER BY quote_ts DESC, quote_id DESC) = 1),
g AS (SELECT underlying, day, expiration, count(delta) AS nd, median(strike) AS med FROM last GROUP BY ALL),
atm AS (SELECT l.* FROM last l JOIN g USING (underlying, day, expiration) WHERE g.nd = 0 OR l.delta IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY underlying, day, expiration
                                   ORDER BY CASE WHEN g.nd > 0 THEN abs(abs(l.delta) - 0.5) ELSE abs(l.strike - g.med) END, quote_id) = 1),
iv AS (SELECT underlying, day, avg(implied_volatility) AS iv_1m FROM atm GROUP BY ALL HAVING count(implied_volatility) > 0),
r AS (SELECT *, lag(iv_1m) OVER w AS before, min(iv_1m) OVER w AS lo, max(iv_1m) OVER w AS hi FROM iv WINDOW w AS (PARTITION BY underlying ORDER BY day))
SELECT underlying, day, iv_1m, iv_1m - before AS iv_change, CASE WHEN hi > lo THEN (iv_1m - lo) / (hi - lo) END AS iv_rank FROM r
