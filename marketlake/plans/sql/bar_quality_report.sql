-- NULL counts, out-of-order rows and repeated timestamps per raw symbol.
WITH o AS (SELECT *, ts < lag(ts) OVER (PARTITION BY symbol ORDER BY bar_id) AS uns FROM bars),
nulls AS (
  SELECT symbol, 'null_count' AS "check", c AS "column", n AS n_bad FROM (
    SELECT symbol,
           count(*) FILTER (WHERE open IS NULL) AS "open", count(*) FILTER (WHERE high IS NULL) AS "high",
           count(*) FILTER (WHERE low IS NULL) AS "low", count(*) FILTER (WHERE close IS NULL) AS "close",
           count(*) FILTER (WHERE adjusted_close IS NULL) AS "adjusted_close",
           count(*) FILTER (WHERE volume IS NULL) AS "volume", count(*) FILTER (WHERE currency IS NULL) AS "currency"
    FROM bars GROUP BY symbol) UNPIVOT (n FOR c IN ("open", "high", "low", "close", "adjusted_close", "volume", "currency"))),
uns AS (SELECT symbol, 'unsorted' AS "check", 'ts' AS "column", count(*) FILTER (WHERE uns) AS n_bad FROM o GROUP BY symbol),
dup AS (SELECT symbol, 'duplicate_ts' AS "check", 'ts' AS "column", sum(n - 1) AS n_bad
        FROM (SELECT symbol, ts, count(*) AS n FROM bars GROUP BY symbol, ts) GROUP BY symbol)
SELECT symbol, "check", "column", CAST(n_bad AS BIGINT) AS n_bad FROM (SELECT * FROM nulls UNION ALL SELECT * FROM uns UNION ALL SELECT * FROM dup)
