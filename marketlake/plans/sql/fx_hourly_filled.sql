-- Hourly last bid, ask and mid per pair as written, interior empty values filled linearly in
-- elapsed time between the nearest hours that have one.
WITH ticks AS (
  SELECT * FROM (SELECT *, coalesce(CAST(CASE
      WHEN regexp_full_match(trim(quote_time), '\d{4}-\d{2}-\d{2}') THEN try_strptime(trim(quote_time), '%Y-%m-%d')
      WHEN regexp_full_match(trim(quote_time), '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(trim(quote_time), '%Y-%m-%d %H:%M:%S')
    END AS TIMESTAMPTZ), CASE
      WHEN regexp_full_match(trim(quote_time), '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z') THEN try_strptime(replace(trim(quote_time), 'Z', '+00:00'), '%Y-%m-%dT%H:%M:%S%z')
      WHEN regexp_full_match(trim(quote_time), '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}[+-]\d{2}:\d{2}') THEN try_strptime(trim(quote_time), '%Y-%m-%dT%H:%M:%S%z')
    END) AS ts FROM fx_ticks) WHERE ts IS NOT NULL),
h AS (SELECT pair, hr AS ts,
             arg_max(bid, (ts, tick_id)) FILTER (WHERE bid IS NOT NULL) AS bid,
             arg_max(ask, (ts, tick_id)) FILTER (WHERE ask IS NOT NULL) AS ask,
             arg_max(mid, (ts, tick_id)) FILTER (WHERE mid IS NOT NULL) AS mid
      FROM (SELECT *, date_trunc('hour', ts) AS hr FROM ticks) GROUP BY pair, hr),
n AS (SELECT *, epoch(ts) AS e,
        last_value(CASE WHEN bid IS NOT NULL THEN epoch(ts) END IGNORE NULLS) OVER bw AS bt0, last_value(bid IGNORE NULLS) OVER bw AS bv0,
        first_value(CASE WHEN bid IS NOT NULL THEN epoch(ts) END IGNORE NULLS) OVER fw AS bt1, first_value(bid IGNORE NULLS) OVER fw AS bv1,
        last_value(CASE WHEN ask IS NOT NULL THEN epoch(ts) END IGNORE NULLS) OVER bw AS at0, last_value(ask IGNORE NULLS) OVER bw AS av0,
        first_value(CASE WHEN ask IS NOT NULL THEN epoch(ts) END IGNORE NULLS) OVER fw AS at1, first_value(ask IGNORE NULLS) OVER fw AS av1,
        last_value(CASE WHEN mid IS NOT NULL THEN epoch(ts) END IGNORE NULLS) OVER bw AS mt0, last_value(mid IGNORE NULLS) OVER bw AS mv0,
        first_value(CASE WHEN mid IS NOT NULL THEN epoch(ts) END IGNORE NULLS) OVER fw AS mt1, first_value(mid IGNORE NULLS) OVER fw AS mv1
      FROM h WINDOW bw AS (PARTITION BY pair ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
                    fw AS (PARTITION BY pair ORDER BY ts ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING))
SELECT pair, ts,
       coalesce(bid, CASE WHEN bv0 IS NOT NULL AND bv1 IS NOT NULL THEN bv0 + (bv1 - bv0) * (e - bt0) / (bt1 - bt0) END) AS bid,
       coalesce(ask, CASE WHEN av0 IS NOT NULL AND av1 IS NOT NULL THEN av0 + (av1 - av0) * (e - at0) / (at1 - at0) END) AS ask,
       coalesce(mid, CASE WHEN mv0 IS NOT NULL AND mv1 IS NOT NULL THEN mv0 + (mv1 - mv0) * (e - mt0) / (mt1 - mt0) END) AS mid
FROM n
