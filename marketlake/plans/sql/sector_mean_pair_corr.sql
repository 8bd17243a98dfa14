-- Mean of the rolling 60-date pair correlations per sector and date, from the sector's 30th date.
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
smap AS (SELECT upper(trim(symbol)) AS symbol, sector, row_number() OVER () AS pos FROM sector_map),
sec AS (SELECT symbol, lower(trim(sector)) AS sector
        FROM (SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY pos) AS rn FROM smap)
        WHERE rn = 1 AND sector IS NOT NULL),
sr AS (SELECT r.symbol, r.ts, r.ret, s.sector FROM rets r JOIN sec s USING (symbol)),
p AS (SELECT x.sector, x.ts, x.symbol AS a, y.symbol AS b, x.ret AS xr, y.ret AS yr
      FROM sr x JOIN sr y ON x.sector = y.sector AND x.ts = y.ts AND x.symbol < y.symbol),
c AS (SELECT sector, ts,
             CASE WHEN regr_count(yr, xr) OVER w >= 2 AND regr_sxx(yr, xr) OVER w > 0 AND regr_syy(yr, xr) OVER w > 0
                  THEN corr(yr, xr) OVER w END AS corr,
             row_number() OVER (PARTITION BY sector, a, b ORDER BY ts) AS i
      FROM p WINDOW w AS (PARTITION BY sector, a, b ORDER BY ts ROWS BETWEEN 59 PRECEDING AND CURRENT ROW)),
m AS (SELECT sector, ts, avg(corr) AS avg_corr FROM c WHERE i >= 30 GROUP BY sector, ts)
SELECT d.sector, d.ts, m.avg_corr FROM (SELECT DISTINCT sector, ts FROM sr) d LEFT JOIN m USING (sector, ts)
