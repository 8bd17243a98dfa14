-- Ticks of EURUSD, USDJPY and GBPUSD written exactly so.
SELECT tick_id, pair FROM fx_ticks WHERE pair IN ('EURUSD', 'USDJPY', 'GBPUSD')
