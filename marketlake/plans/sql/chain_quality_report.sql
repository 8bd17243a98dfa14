-- Chain quality counts per underlying.
WITH o AS (SELECT *, coalesce(quote_ts < lag(quote_ts) OVER (PARTITION BY underlying ORDER BY quote_id), false) AS uns FROM option_quotes),
a AS (SELECT underlying, count(*) AS n_rows,
        count(*) FILTER (WHERE bid IS NULL OR ask IS NULL) AS missing_price,
        count(*) FILTER (WHERE delta IS NULL) AS missing_delta,
        count(*) FILTER (WHERE currency IS NULL) AS missing_currency,
        count(*) FILTER (WHERE bid > ask) AS crossed,
        count(*) FILTER (WHERE expiration < CAST(quote_ts AS DATE)) AS expired,
        count(*) FILTER (WHERE upper(option_type) NOT IN ('C', 'P', 'CALL', 'PUT')) AS bad_type,
        count(*) FILTER (WHERE uns) AS unsorted
      FROM o GROUP BY underlying)
SELECT underlying, "check", CAST(n_bad AS BIGINT) AS n_bad, n_rows
FROM a UNPIVOT (n_bad FOR "check" IN (missing_price, missing_delta, missing_currency, crossed, expired, bad_type, unsorted))
