-- Call and put premium per trade date and their difference.
WITH f AS (SELECT trade_date,
             CASE WHEN upper(call_put) IN ('C', 'CALL') THEN 'call' WHEN upper(call_put) IN ('P', 'PUT') THEN 'put' END AS side,
             coalesce(notional, CAST(volume AS DOUBLE), 0.0) AS amt FROM option_flow)
SELECT trade_date, coalesce(sum(amt) FILTER (WHERE side = 'call'), 0.0) AS call_notional,
       coalesce(sum(amt) FILTER (WHERE side = 'put'), 0.0) AS put_notional,
       coalesce(sum(amt) FILTER (WHERE side = 'call'), 0.0) - coalesce(sum(amt) FILTER (WHERE side = 'put'), 0.0) AS imbalance
FROM f GROUP BY trade_date
