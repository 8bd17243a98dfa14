-- Base-currency minus quote-currency policy rate in force on each day a pair has a tick.
WITH ticks AS (
  SELECT * FROM (SELECT *, coalesce(CAST(CASE
      WHEN regexp_full_match(trim(quote_time), '\d{4}-\d{2}-\d{2}') THEN try_strptime(trim(quote_time), '%Y-%m-%d')
      WHEN regexp_full_match(trim(quote_time), '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(trim(quote_time), '%Y-%m-%d %H:%M:%S')
    END AS TIMESTAMPTZ), CASE
      WHEN regexp_full_match(trim(quote_time), '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z') THEN try_strptime(replace(trim(quote_time), 'Z', '+00:00'), '%Y-%m-%dT%H:%M:%S%z')
      WHEN regexp_full_match(trim(quote_time), '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}[+-]\d{2}:\d{2}') THEN try_strptime(trim(quote_time), '%Y-%m-%dT%H:%M:%S%z')
    END) AS ts FROM fx_ticks) WHERE ts IS NOT NULL),
days AS (SELECT DISTINCT upper(replace(pair, '/', '')) AS pair, CAST(ts AS DATE) AS day FROM ticks),
m AS (SELECT *, row_number() OVER () AS pos FROM macro_series),
rates AS (SELECT name AS ccy, ts, arg_max(value, pos) FILTER (WHERE value IS NOT NULL) AS rate FROM m WHERE series = 'policy_rate' GROUP BY name, ts),
known AS (SELECT ccy, CAST(ts AS DATE) AS day, ts, rate FROM rates WHERE rate IS NOT NULL),
legs AS (SELECT pair, day,
                CASE WHEN regexp_full_match(pair, '[A-Z]{6}') THEN substr(pair, 1, 3) END AS base,
                CASE WHEN regexp_full_match(pair, '[A-Z]{6}') THEN substr(pair, 4, 3) END AS quote FROM days)
SELECT pair, CAST(day AS TIMESTAMP) AS ts,
       (SELECT arg_max(rate, ts) FROM known k WHERE k.ccy = legs.base AND k.day <= legs.day)
     - (SELECT arg_max(rate, ts) FROM known k WHERE k.ccy = legs.quote AND k.day <= legs.day) AS carry
FROM legs
