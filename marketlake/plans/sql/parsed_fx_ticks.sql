-- FX ticks whose vendor time parses, with the UTC timestamp.
WITH ticks AS (
  SELECT * FROM (SELECT *, coalesce(CAST(CASE
      WHEN regexp_full_match(quote_time, '\d{4}-\d{2}-\d{2}') THEN try_strptime(quote_time, '%Y-%m-%d')
      WHEN regexp_full_match(quote_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(quote_time, '%Y-%m-%d %H:%M:%S')
    END AS TIMESTAMPTZ), CASE
      WHEN regexp_full_match(quote_time, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z') THEN try_strptime(replace(quote_time, 'Z', '+00:00'), '%Y-%m-%dT%H:%M:%S%z')
      WHEN regexp_full_match(quote_time, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}[+-]\d{2}:\d{2}') THEN try_strptime(quote_time, '%Y-%m-%dT%H:%M:%S%z')
    END) AS ts FROM fx_ticks) WHERE ts IS NOT NULL)
SELECT tick_id, pair, ts, bid, ask, mid, source FROM ticks
