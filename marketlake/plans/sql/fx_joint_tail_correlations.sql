-- Per pair of FX pairs, correlation of normal scores (u = r / n) on complete dates where both lie
-- below -1.6448536 (lower) or both above 1.6448536 (upper), stamped with the last complete date.
-- Normal scores use Acklam's rational approximation of the inverse normal CDF (relative error
-- about 1e-9), a different published method from the one in the library.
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
full_dates AS (SELECT ts FROM rets GROUP BY ts HAVING count(r) = (SELECT count(DISTINCT pair) FROM rets)),
ranked AS (SELECT pair, ts, rank() OVER (PARTITION BY pair ORDER BY r) + (count(*) OVER (PARTITION BY pair, r) - 1) / 2.0 AS rk,
                  count(*) OVER (PARTITION BY pair) AS n
           FROM rets SEMI JOIN full_dates USING (ts)),
uu AS (SELECT pair, ts, least(greatest(rk / n, 1e-6), 1 - 1e-6) AS u FROM ranked),
z AS (SELECT pair, ts, CASE WHEN u < 0.02425 THEN
       (((((-7.784894002430293e-03 * sqrt(-2 * ln(u)) - 3.223964580411365e-01) * sqrt(-2 * ln(u)) - 2.400758277161838e+00)
          * sqrt(-2 * ln(u)) - 2.549732539343734e+00) * sqrt(-2 * ln(u)) + 4.374664141464968e+00) * sqrt(-2 * ln(u)) + 2.938163982698783e+00)
       / ((((7.784695709041462e-03 * sqrt(-2 * ln(u)) + 3.224671290700398e-01) * sqrt(-2 * ln(u)) + 2.445134137142996e+00)
          * sqrt(-2 * ln(u)) + 3.754408661907416e+00) * sqrt(-2 * ln(u)) + 1)
     WHEN u > 1 - 0.02425 THEN
       -(((((-7.784894002430293e-03 * sqrt(-2 * ln(1 - u)) - 3.223964580411365e-01) * sqrt(-2 * ln(1 - u)) - 2.400758277161838e+00)
          * sqrt(-2 * ln(1 - u)) - 2.549732539343734e+00) * sqrt(-2 * ln(1 - u)) + 4.374664141464968e+00) * sqrt(-2 * ln(1 - u)) + 2.938163982698783e+00)
       / ((((7.784695709041462e-03 * sqrt(-2 * ln(1 - u)) + 3.224671290700398e-01) * sqrt(-2 * ln(1 - u)) + 2.445134137142996e+00)
          * sqrt(-2 * ln(1 - u)) + 3.754408661907416e+00) * sqrt(-2 * ln(1 - u)) + 1)
     ELSE
       (((((-3.969683028665376e+01 * (u - 0.5) * (u - 0.5) + 2.209460984245205e+02) * (u - 0.5) * (u - 0.5) - 2.759285104469687e+02)
          * (u - 0.5) * (u - 0.5) + 1.383577518672690e+02) * (u - 0.5) * (u - 0.5) - 3.066479806614716e+01) * (u - 0.5) * (u - 0.5) + 2.506628277459239e+00)
       * (u - 0.5)
       / (((((-5.447609879822406e+01 * (u - 0.5) * (u - 0.5) + 1.615858368580409e+02) * (u - 0.5) * (u - 0.5) - 1.556989798598866e+02)
          * (u - 0.5) * (u - 0.5) + 6.680131188771972e+01) * (u - 0.5) * (u - 0.5) - 1.328068155288572e+01) * (u - 0.5) * (u - 0.5) + 1)
END AS z FROM uu),
j AS (SELECT x.pair AS a, y.pair AS b, x.z AS zx, y.z AS zy FROM z x JOIN z y ON x.ts = y.ts AND x.pair < y.pair)
SELECT a, b, (SELECT max(ts) FROM full_dates) AS ts,
       CASE WHEN count(*) FILTER (WHERE zx < -1.6448536 AND zy < -1.6448536) >= 2
             AND var_pop(zx) FILTER (WHERE zx < -1.6448536 AND zy < -1.6448536) > 0
             AND var_pop(zy) FILTER (WHERE zx < -1.6448536 AND zy < -1.6448536) > 0
            THEN corr(zy, zx) FILTER (WHERE zx < -1.6448536 AND zy < -1.6448536) END AS lower_corr,
       CASE WHEN count(*) FILTER (WHERE zx > 1.6448536 AND zy > 1.6448536) >= 2
             AND var_pop(zx) FILTER (WHERE zx > 1.6448536 AND zy > 1.6448536) > 0
             AND var_pop(zy) FILTER (WHERE zx > 1.6448536 AND zy > 1.6448536) > 0
            THEN corr(zy, zx) FILTER (WHERE zx > 1.6448536 AND zy > 1.6448536) END AS upper_corr
FROM j GROUP BY a, b
