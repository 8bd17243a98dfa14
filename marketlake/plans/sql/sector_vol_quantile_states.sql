-- Two volatility states per sector from the rank of the basket's 21-row rolling std, one-hot probabilities.
WITH latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT * REPLACE (upper(trim(symbol)) AS symbol),
           row_number() OVER (PARTITION BY upper(trim(symbol)), ts ORDER BY loaded_at DESC, bar_id DESC) AS rn
    FROM bars) WHERE rn = 1),
padded AS (
  SELECT symbol, ts, last_value(close IGNORE NULLS) OVER (PARTITION BY symbol ORDER BY ts
         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS c
  FROM latest),
rets AS (SELECT symbol, ts, CASE WHEN lag(c) OVER w <> 0 THEN c / lag(c) OVER w - 1 END AS ret
         FROM padded WINDOW w AS (PARTITION BY symbol ORDER BY ts)),
smap AS (SELECT upper(trim(symbol)) AS symbol, sector, row_number() OVER () AS pos FROM sector_map),
sec AS (SELECT symbol, lower(trim(sector)) AS sector
        FROM (SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY pos) AS rn FROM smap)
        WHERE rn = 1 AND sector IS NOT NULL),
basket AS (SELECT sector, ts, avg(ret) AS basket_ret FROM rets JOIN sec USING (symbol) WHERE ret IS NOT NULL GROUP BY sector, ts),
s AS (SELECT sector, ts, CASE WHEN count(basket_ret) OVER w = 21 THEN stddev_samp(basket_ret) OVER w END AS s
      FROM basket WINDOW w AS (PARTITION BY sector ORDER BY ts ROWS BETWEEN 20 PRECEDING AND CURRENT ROW)),
r AS (SELECT sector, ts, row_number() OVER (PARTITION BY sector ORDER BY s, ts) AS r, count(*) OVER (PARTITION BY sector) AS n
      FROM s WHERE s IS NOT NULL),
st AS (SELECT sector, ts, CASE WHEN n = 1 THEN 0 ELSE greatest(0, ceil((r - 1) * 2.0 / (n - 1)) - 1) END AS state FROM r)
SELECT s.sector, s.ts, CAST(st.state AS INTEGER) AS state,
       CASE WHEN st.state = 0 THEN 1.0 ELSE 0.0 END AS p0, CASE WHEN st.state = 1 THEN 1.0 ELSE 0.0 END AS p1
FROM s LEFT JOIN st USING (sector, ts)
