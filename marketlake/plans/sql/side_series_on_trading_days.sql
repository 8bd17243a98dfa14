-- Side series on the equity trading days: levels carried forward, flows zero-filled.
WITH latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT * REPLACE (upper(trim(symbol)) AS symbol),
           row_number() OVER (PARTITION BY upper(trim(symbol)), ts ORDER BY loaded_at DESC, bar_id DESC) AS rn
    FROM bars) WHERE rn = 1),
cal AS (SELECT DISTINCT CAST(ts AS DATE) AS day FROM latest),
m AS (SELECT *, row_number() OVER () AS pos FROM macro_series),
d AS (SELECT series, name, CAST(ts AS DATE) AS day, arg_max(value, pos) FILTER (WHERE value IS NOT NULL) AS value FROM m GROUP BY series, name, CAST(ts AS DATE)),
k AS (SELECT DISTINCT series, name FROM d),
g AS (SELECT k.series, k.name, c.day, d.value FROM k CROSS JOIN cal c
      LEFT JOIN d ON d.series = k.series AND d.name = k.name AND d.day = c.day)
SELECT series, name, day AS ts,
       CASE WHEN series = 'flow' THEN coalesce(value, 0)
            ELSE last_value(value IGNORE NULLS) OVER (PARTITION BY series, name ORDER BY day
                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) END AS value
FROM g
