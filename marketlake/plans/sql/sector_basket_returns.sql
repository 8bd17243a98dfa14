-- Equal-weight mean of the symbols' daily simple returns per sector and date.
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
sr AS (SELECT r.symbol, r.ts, r.ret, s.sector FROM rets r JOIN sec s USING (symbol))
SELECT sector, ts, avg(ret) AS basket_ret, count(ret) AS n FROM sr WHERE ret IS NOT NULL GROUP BY sector, ts
