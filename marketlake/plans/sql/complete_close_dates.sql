-- Dates on which every symbol with any close has one.
WITH latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT * REPLACE (upper(trim(symbol)) AS symbol),
           row_number() OVER (PARTITION BY upper(trim(symbol)), ts ORDER BY loaded_at DESC, bar_id DESC) AS rn
    FROM bars) WHERE rn = 1),
have AS (SELECT * FROM latest WHERE close IS NOT NULL)
SELECT ts, count(DISTINCT symbol) AS n_symbols FROM have GROUP BY ts
HAVING count(DISTINCT symbol) = (SELECT count(DISTINCT symbol) FROM have)
