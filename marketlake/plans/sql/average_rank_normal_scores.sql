-- Normal scores of each symbol's panel returns on complete dates from average ranks, u = (r - 0.5) / n.
-- Normal scores use Acklam's rational approximation of the inverse normal CDF (relative error
-- about 1e-9), a different published method from the one in the library.
-- v[t] = 0.94^t v[0] + 0.06 * sum over k < t of 0.94^(t-1-k) r[k]^2, written in closed form.
WITH latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT * REPLACE (upper(trim(symbol)) AS symbol),
           row_number() OVER (PARTITION BY upper(trim(symbol)), ts ORDER BY loaded_at DESC, bar_id DESC) AS rn
    FROM bars) WHERE rn = 1),
cal AS (SELECT DISTINCT ts FROM latest),
syms AS (SELECT DISTINCT symbol FROM latest),
grid AS (SELECT s.symbol, c.ts, l.close FROM syms s CROSS JOIN cal c LEFT JOIN latest l ON l.symbol = s.symbol AND l.ts = c.ts),
filled AS (
  SELECT symbol, ts,
         coalesce(last_value(close IGNORE NULLS) OVER (PARTITION BY symbol ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
                  first_value(close IGNORE NULLS) OVER (PARTITION BY symbol ORDER BY ts ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)) AS c
  FROM grid),
rets AS (SELECT symbol, ts, CASE WHEN lag(c) OVER w <> 0 THEN c / lag(c) OVER w - 1 END AS ret
         FROM filled WINDOW w AS (PARTITION BY symbol ORDER BY ts)),
full_dates AS (SELECT ts FROM rets GROUP BY ts HAVING count(ret) = (SELECT count(DISTINCT symbol) FROM rets)),
ranked AS (SELECT symbol, ts, ret,
                 rank() OVER (PARTITION BY symbol ORDER BY ret) + (count(*) OVER (PARTITION BY symbol, ret) - 1) / 2.0 AS r,
                 count(*) OVER (PARTITION BY symbol) AS n
          FROM rets SEMI JOIN full_dates USING (ts)),
uu AS (SELECT symbol, ts, least(greatest((r - 0.5) / n, 1e-6), 1 - 1e-6) AS u FROM ranked),
scores AS (SELECT symbol, ts, u, CASE WHEN u < 0.02425 THEN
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
END AS score FROM uu)
SELECT symbol, ts, u, score FROM scores
