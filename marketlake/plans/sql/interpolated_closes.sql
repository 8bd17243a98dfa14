-- Interior NULL closes filled linearly by elapsed time and by row position within segments
-- that break wherever consecutive bars lie more than 5 days apart.
WITH latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT * REPLACE (upper(trim(symbol)) AS symbol),
           row_number() OVER (PARTITION BY upper(trim(symbol)), ts ORDER BY loaded_at DESC, bar_id DESC) AS rn
    FROM bars) WHERE rn = 1),
b AS (SELECT symbol, ts, close, row_number() OVER (PARTITION BY symbol ORDER BY ts) AS i,
             CASE WHEN ts - lag(ts) OVER (PARTITION BY symbol ORDER BY ts) > INTERVAL 5 DAY THEN 1 ELSE 0 END AS brk
      FROM latest),
s AS (SELECT *, sum(brk) OVER (PARTITION BY symbol ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS g FROM b),
n AS (SELECT *,
        last_value(CASE WHEN close IS NOT NULL THEN epoch(ts) END IGNORE NULLS) OVER bw AS t0,
        last_value(CASE WHEN close IS NOT NULL THEN i END IGNORE NULLS) OVER bw AS i0,
        last_value(close IGNORE NULLS) OVER bw AS c0,
        first_value(CASE WHEN close IS NOT NULL THEN epoch(ts) END IGNORE NULLS) OVER fw AS t1,
        first_value(CASE WHEN close IS NOT NULL THEN i END IGNORE NULLS) OVER fw AS i1,
        first_value(close IGNORE NULLS) OVER fw AS c1
      FROM s WINDOW bw AS (PARTITION BY symbol, g ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
                    fw AS (PARTITION BY symbol, g ORDER BY ts ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING))
SELECT symbol, ts, close,
       CASE WHEN close IS NOT NULL THEN close
            WHEN c0 IS NOT NULL AND c1 IS NOT NULL THEN c0 + (c1 - c0) * (epoch(ts) - t0) / (t1 - t0) END AS close_time,
       CASE WHEN close IS NOT NULL THEN close
            WHEN c0 IS NOT NULL AND c1 IS NOT NULL THEN c0 + (c1 - c0) * (i - i0) / (i1 - i0) END AS close_linear
FROM n
