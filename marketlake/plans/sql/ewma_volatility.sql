-- EWMA volatility (decay 0.94) on complete panel dates, seeded by each symbol's sample variance:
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
r AS (SELECT symbol, ts, ret, row_number() OVER (PARTITION BY symbol ORDER BY ts) - 1 AS i,
             var_samp(ret) OVER (PARTITION BY symbol) AS v0
      FROM rets SEMI JOIN full_dates USING (ts)),
acc AS (SELECT symbol, ts, i, v0,
               sum(ret * ret * pow(0.94, -(i + 1))) OVER (PARTITION BY symbol ORDER BY ts
                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS s
        FROM r)
SELECT symbol, ts, sqrt(pow(0.94, i) * (v0 + 0.06 * coalesce(s, 0))) AS sigma FROM acc
