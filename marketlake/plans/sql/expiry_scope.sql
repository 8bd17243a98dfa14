-- Expiries nearest 7, 30 and 90 days after 2024-12-20 21:00 UTC per underlying, with the targets won.
WITH e AS (SELECT DISTINCT underlying, expiration FROM option_quotes WHERE quote_ts <= TIMESTAMPTZ '2024-12-20 21:00:00+00'),
d AS (SELECT underlying, expiration,
             CAST(floor(epoch(CAST(expiration AS TIMESTAMPTZ) - TIMESTAMPTZ '2024-12-20 21:00:00+00') / 86400) AS INTEGER) AS dte FROM e),
t AS (SELECT d.*, t.target FROM d, (VALUES (7), (30), (90)) t(target) WHERE dte >= 0),
w AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY underlying, target ORDER BY abs(dte - target), expiration) AS rn FROM t) WHERE rn = 1)
SELECT underlying, expiration, dte, list_sort(list(CAST(target AS INTEGER))) AS targets FROM w GROUP BY underlying, expiration, dte
