-- Rolling 60-date correlation of every symbol's panel return with the first symbol's return.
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
bench AS (SELECT ts, ret AS b FROM rets WHERE symbol = (SELECT min(symbol) FROM rets)),
j AS (SELECT r.symbol, r.ts, r.ret, k.b FROM rets r LEFT JOIN bench k USING (ts))
SELECT symbol, ts,
       CASE WHEN regr_count(ret, b) OVER w >= 30 AND regr_sxx(ret, b) OVER w > 0 AND regr_syy(ret, b) OVER w > 0
            THEN corr(ret, b) OVER w END AS corr_bench_60
FROM j WINDOW w AS (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 59 PRECEDING AND CURRENT ROW)
