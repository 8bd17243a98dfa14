-- Mean ATM implied volatility per term bucket and the exact quadratic (three buckets) or line (two)
-- through the points (sqrt(d / 365.25), iv) for d = 7, 30 and 90 days.
WITH q AS (SELECT DISTINCT ON (quote_id) * FROM option_quotes),
live AS (SELECT *, CAST(datediff('day', (SELECT CAST(max(quote_ts) AS DATE) FROM option_quotes), expiration) AS INTEGER) AS days_to_exp
         FROM q WHERE datediff('day', (SELECT CAST(max(quote_ts) AS DATE) FROM option_quotes), expiration) >= 0),
g AS (SELECT underlying, expiration, count(delta) AS nd, median(strike) AS med FROM live GROUP BY 1, 2),
s AS (SELECT l.*, CASE WHEN g.nd > 0 THEN abs(abs(l.delta) - 0.5) ELSE abs(l.strike - g.med) END AS score
      FROM live l JOIN g USING (underlying, expiration) WHERE g.nd = 0 OR l.delta IS NOT NULL),
atm AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY underlying, expiration ORDER BY score, quote_id) AS rn FROM s)
        WHERE rn = 1),
b AS (SELECT underlying, implied_volatility AS iv,
             CASE WHEN days_to_exp <= 18 THEN '1w' WHEN days_to_exp <= 60 THEN '1m' ELSE '3m' END AS bucket FROM atm),
p AS (SELECT u.underlying, avg(b.iv) FILTER (WHERE b.bucket = '1w') AS y1, avg(b.iv) FILTER (WHERE b.bucket = '1m') AS y2,
             avg(b.iv) FILTER (WHERE b.bucket = '3m') AS y3
      FROM (SELECT DISTINCT underlying FROM live) u LEFT JOIN b USING (underlying) GROUP BY u.underlying),
x AS (SELECT *, sqrt(7 / 365.25) AS x1, sqrt(30 / 365.25) AS x2, sqrt(90 / 365.25) AS x3,
             (y1 IS NOT NULL)::INT + (y2 IS NOT NULL)::INT + (y3 IS NOT NULL)::INT AS k FROM p),
f AS (SELECT *,
             ((y3 - y2) / (x3 - x2) - (y2 - y1) / (x2 - x1)) / (x3 - x1) AS c3,
             CASE WHEN y1 IS NOT NULL THEN x1 ELSE x2 END AS xa, CASE WHEN y1 IS NOT NULL THEN y1 ELSE y2 END AS ya,
             CASE WHEN y3 IS NOT NULL THEN x3 ELSE x2 END AS xb, CASE WHEN y3 IS NOT NULL THEN y3 ELSE y2 END AS yb
      FROM x)
SELECT underlying, y1 AS iv_1w, y2 AS iv_1m, y3 AS iv_3m,
       CASE WHEN k = 3 THEN y1 - ((y2 - y1) / (x2 - x1) - c3 * (x1 + x2)) * x1 - c3 * x1 * x1
            WHEN k = 2 THEN ya - (yb - ya) / (xb - xa) * xa END AS iv_level,
       CASE WHEN k = 3 THEN (y2 - y1) / (x2 - x1) - c3 * (x1 + x2)
            WHEN k = 2 THEN (yb - ya) / (xb - xa) END AS iv_slope,
       CASE WHEN k = 3 THEN c3 END AS iv_curvature
FROM f
