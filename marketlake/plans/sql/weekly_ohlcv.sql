-- Weekly bars closing on Sunday, with empty weeks between a symbol's first and last bar.
WITH latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT * REPLACE (upper(trim(symbol)) AS symbol),
           row_number() OVER (PARTITION BY upper(trim(symbol)), ts ORDER BY loaded_at DESC, bar_id DESC) AS rn
    FROM bars) WHERE rn = 1),
b AS (SELECT *, CAST(ts AS DATE) + CAST((7 - isodow(CAST(ts AS DATE))) % 7 AS INTEGER) AS wk FROM latest),
agg AS (
  SELECT symbol, wk,
         arg_min(open, ts) FILTER (WHERE open IS NOT NULL) AS open, max(high) AS high, min(low) AS low,
         arg_max(close, ts) FILTER (WHERE close IS NOT NULL) AS close,
         arg_max(adjusted_close, ts) FILTER (WHERE adjusted_close IS NOT NULL) AS adjusted_close,
         CAST(coalesce(sum(volume), 0) AS BIGINT) AS volume
  FROM b GROUP BY symbol, wk),
weeks AS (
  SELECT symbol, unnest(generate_series(min(wk), max(wk), INTERVAL 7 DAY)) AS wk FROM b GROUP BY symbol)
SELECT w.symbol, CAST(CAST(w.wk AS DATE) AS TIMESTAMPTZ) AS ts, a.open, a.high, a.low, a.close, a.adjusted_close,
       CAST(coalesce(a.volume, 0) AS BIGINT) AS volume
FROM weeks w LEFT JOIN agg a ON a.symbol = w.symbol AND a.wk = CAST(w.wk AS DATE)
