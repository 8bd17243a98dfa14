-- DCC-like smoothed correlation between FX pairs (alpha 0.05, beta 0.93, NULL returns as 0). The
-- recurrence c[t] = 0.02 S + 0.05 p[t-1] + 0.93 c[t-1], c[0] = S, is written in closed form:
-- c[t] = 0.93^t S + 0.02 S (1 - 0.93^t) / 0.07 + 0.05 * 0.93^t * sum over k < t of 0.93^-(k+1) p[k].
-- NULL for pairs with fewer than 100 returns.
WITH ticks AS (
  SELECT * FROM (SELECT *, coalesce(CAST(CASE
      WHEN regexp_full_match(trim(quote_time), '\d{4}-\d{2}-\d{2}') THEN try_strptime(trim(quote_time), '%Y-%m-%d')
      WHEN regexp_full_match(trim(quote_time), '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(trim(quote_time), '%Y-%m-%d %H:%M:%S')
    END AS TIMESTAMPTZ), CASE
      WHEN regexp_full_match(trim(quote_time), '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z') THEN try_strptime(replace(trim(quote_time), 'Z', '+00:00'), '%Y-%m-%dT%H:%M:%S%z')
      WHEN regexp_full_match(trim(quote_time), '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}[+-]\d{2}:\d{2}') THEN try_strptime(trim(quote_time), '%Y-%m-%dT%H:%M:%S%z')
    END) AS ts FROM fx_ticks) WHERE ts IS NOT NULL),
norm AS (SELECT upper(replace(pair, '/', '')) AS pair, ts, tick_id, coalesce(mid, (bid + ask) / 2) AS price FROM ticks),
daily AS (SELECT pair, CAST(date_trunc('day', ts) AS TIMESTAMPTZ) AS ts,
                 arg_max(price, (ts, tick_id)) FILTER (WHERE price IS NOT NULL) AS price
          FROM norm WHERE regexp_full_match(pair, '[A-Z]{6}') GROUP BY 1, 2),
days AS (SELECT DISTINCT ts FROM daily),
grid AS (SELECT p.pair, d.ts, x.price FROM (SELECT DISTINCT pair FROM daily) p CROSS JOIN days d
         LEFT JOIN daily x ON x.pair = p.pair AND x.ts = d.ts),
filled AS (SELECT pair, ts, last_value(price IGNORE NULLS) OVER (PARTITION BY pair ORDER BY ts
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS price FROM grid),
rets AS (SELECT pair, ts, CASE WHEN price / lag(price) OVER (PARTITION BY pair ORDER BY ts) > 0
                         THEN ln(price / lag(price) OVER (PARTITION BY pair ORDER BY ts)) END AS r FROM filled),
r0 AS (SELECT pair, ts, coalesce(r, 0) AS r FROM rets),
j AS (SELECT x.pair AS a, y.pair AS b, x.ts, x.r AS rx, y.r AS ry FROM r0 x JOIN r0 y ON x.ts = y.ts AND x.pair < y.pair),
s AS (SELECT a, b, covar_samp(rx, ry) AS sxy, var_samp(rx) AS sxx, var_samp(ry) AS syy FROM j GROUP BY a, b),
t AS (SELECT *, row_number() OVER (PARTITION BY a, b ORDER BY ts) - 1 AS i FROM j),
acc AS (SELECT a, b, ts, i,
               coalesce(sum(rx * ry * pow(0.93, -(i + 1))) OVER w, 0) AS pxy,
               coalesce(sum(rx * rx * pow(0.93, -(i + 1))) OVER w, 0) AS pxx,
               coalesce(sum(ry * ry * pow(0.93, -(i + 1))) OVER w, 0) AS pyy
        FROM t WINDOW w AS (PARTITION BY a, b ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)),
c AS (SELECT acc.ts, acc.a, acc.b,
             pow(0.93, i) * sxy + 0.02 * sxy * (1 - pow(0.93, i)) / 0.07 + 0.05 * pow(0.93, i) * pxy AS cxy,
             pow(0.93, i) * sxx + 0.02 * sxx * (1 - pow(0.93, i)) / 0.07 + 0.05 * pow(0.93, i) * pxx AS cxx,
             pow(0.93, i) * syy + 0.02 * syy * (1 - pow(0.93, i)) / 0.07 + 0.05 * pow(0.93, i) * pyy AS cyy
      FROM acc JOIN s USING (a, b))
SELECT ts, a, b, cxy / (sqrt(cxx * cyy) + 1e-12) AS corr FROM c
