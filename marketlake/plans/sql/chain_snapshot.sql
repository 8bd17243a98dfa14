-- Latest quote per contract at or before 2024-12-20 21:00 UTC.
SELECT underlying, expiration, strike, option_type, quote_id, quote_ts, bid, ask, delta, implied_volatility
FROM (SELECT *, row_number() OVER (PARTITION BY underlying, expiration, strike, option_type
                                   ORDER BY quote_ts DESC, quote_id DESC) AS rn
      FROM option_quotes WHERE quote_ts <= TIMESTAMPTZ '2024-12-20 21:00:00+00') WHERE rn = 1
