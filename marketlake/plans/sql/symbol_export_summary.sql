-- One row per exported symbol folder: its label 'SYMBOL (Name)' (bare symbol without a name, characters
-- outside letters, digits, space, parentheses, dot, dash and underscore removed), bar count and time range.
WITH latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT * REPLACE (upper(trim(symbol)) AS symbol),
           row_number() OVER (PARTITION BY upper(trim(symbol)), ts ORDER BY loaded_at DESC, bar_id DESC) AS rn
    FROM bars) WHERE rn = 1),
l AS (SELECT symbol, name FROM (SELECT upper(trim(symbol)) AS symbol, name,
                                       row_number() OVER (PARTITION BY upper(trim(symbol)) ORDER BY listing_id) AS rn
                                FROM listings) WHERE rn = 1),
g AS (SELECT symbol, count(*) AS n_bars, min(ts) AS first_ts, max(ts) AS last_ts FROM latest GROUP BY symbol)
SELECT regexp_replace(CASE WHEN l.name IS NOT NULL AND l.name <> '' THEN g.symbol || ' (' || l.name || ')' ELSE g.symbol END,
                      '[^A-Za-z0-9 ().\-_]', '', 'g') AS label,
       g.symbol, g.n_bars, g.first_ts, g.last_ts
FROM g LEFT JOIN l USING (symbol)
