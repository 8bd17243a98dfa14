-- Last non-NULL bid, ask and mid per pair and UTC day.
WITH ticks AS (
  SELECT * FROM (SELECT *, coalesce(CAST(CASE
      WHEN regexp_full_match(trim(quote_time), '\d{4}-\d{2}-\d{2}') THEN try_strptime(trim(quote_time), '%Y-%m-%d')
      WHEN regexp_full_match(trim(quote_time), '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(trim(quote_time), '%Y-%m-%d %H:%M:%S')
    END AS TIMESTAMPTZ), CASE
      WHEN regexp_full_match(trim(quote_time), '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z') THEN try_strptime(replace(trim(quote_time), 'Z', '+00:00'), '%Y-%m-%dT%H:%M:%S%z')
      WHEN regexp_full_match(trim(quote_time), '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}[+-]\d{2}:\d{2}') THEN try_strptime(trim(quote_time), '%Y-%m-%dT%H:%M:%S%z')
    END) AS ts FROM fx_ticks) WHERE ts IS NOT NULL)
SELECT pair, CAST(date_trunc('day', ts) AS TIMESTAMPTZ) AS ts,
       arg_max(bid, (ts, tick_id)) FILTER (WHERE bid IS NOT NULL) AS bid,
       arg_max(ask, (ts, tick_id)) FILTER (WHERE ask IS NOT NULL) AS ask,
       arg_max(mid, (ts, tick_id)) FILTER (WHERE mid IS NOT NULL) AS mid
FROM ticks GROUP BY pair, date_trunc('day', ts)
