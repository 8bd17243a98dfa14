-- The winning bar per symbol and ts, priced in dollars at the latest rate quoted at or before its time.
WITH latest AS (
  SELECT * REPLACE (upper(trim(symbol)) AS symbol, upper(trim(currency)) AS currency) FROM bars
  QUALIFY row_number() OVER (PARTITION BY upper(trim(symbol)), ts ORDER BY loaded_at DESC, bar_id DESC) = 1),
ticks AS (
  SELECT tick_id, upper(replace(pair, '/', '')) AS pair, coalesce(mid, (bid + ask) / 2) AS mid, coalesce(CAST(CASE
      WHEN regexp_full_match(quote_time, '\d{4}-\d{2}-\d{2}') THEN try_strptime(quote_time, '%Y-%m-%d')
      WHEN regexp_full_match(quote_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(quote_time, '%Y-%m-%d %H:%M:%S')
    END AS TIMESTAMPTZ), CASE
      WHEN regexp_full_match(quote_time, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z') THEN try_strptime(replace(quote_time, 'Z', '+00:00'), '%Y-%m-%dT%H:%M:%S%z')
      WHEN regexp_full_match(quote_time, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}[+-]\d{2}:\d{2}') THEN try_strptime(quote_time, '%Y-%m-%dT%H:%M:%S%z')
    END) AS ts
  FROM fx_ticks),
rates AS (
  SELECT CASE WHEN pair LIKE '___USD' THEN pair[1:3] ELSE pair[4:6] END AS currency, ts,
         arg_max(CASE WHEN pair LIKE '___USD' THEN mid ELSE 1 / mid END, tick_id) AS rate
  FROM ticks WHERE ts IS NOT NULL AND mid > 0 AND regexp_full_match(pair, '[A-Z]{3}USD|USD[A-Z]{3}') GROUP BY ALL),
priced AS (
  SELECT l.*, CASE WHEN l.currency = 'USD' THEN 1 ELSE r.rate END AS usd_rate, CASE WHEN l.currency <> 'USD' THEN r.ts END AS rate_ts
  FROM latest l ASOF LEFT JOIN rates r ON l.currency = r.currency AND CAST(l.ts AS TIMESTAMPTZ) >= r.ts)
SELECT symbol, ts, currency, usd_rate, rate_ts, open * usd_rate AS open, high * usd_rate AS high, low * usd_rate AS low,
       close * usd_rate AS close, adjusted_close * usd_rate AS adjusted_close, volume
FROM priced
