-- 10-year minus 2-year yield, each tenor carried forward over both tenors' dates, with Fed tone.
WITH m AS (SELECT *, row_number() OVER () AS pos FROM macro_series),
y AS (SELECT name, ts, arg_max(value, pos) FILTER (WHERE value IS NOT NULL) AS v FROM m WHERE series = 'yield' AND name IN ('2y', '10y') GROUP BY name, ts),
dates AS (SELECT DISTINCT ts FROM y),
wide AS (SELECT d.ts, s.v AS s, l.v AS l FROM dates d
         LEFT JOIN y s ON s.ts = d.ts AND s.name = '2y' LEFT JOIN y l ON l.ts = d.ts AND l.name = '10y'),
f AS (SELECT ts, last_value(s IGNORE NULLS) OVER o AS s, last_value(l IGNORE NULLS) OVER o AS l
      FROM wide WINDOW o AS (ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
tone AS (SELECT ts, arg_max(value, pos) FILTER (WHERE value IS NOT NULL) AS fed_tone FROM m WHERE series = 'sentiment' AND name = 'fed_tone' GROUP BY ts)
SELECT f.ts, f.l - f.s AS term_spread, tone.fed_tone FROM f LEFT JOIN tone USING (ts)
