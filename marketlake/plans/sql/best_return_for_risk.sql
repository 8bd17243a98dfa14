-- The 15 active stocks of every exchange and sector with the most annual return for their volatility.
WITH b AS (SELECT upper(trim(symbol)) AS symbol, ts, adjusted_close FROM bars
           QUALIFY row_number() OVER (PARTITION BY upper(trim(symbol)), ts ORDER BY loaded_at DESC, bar_id DESC) = 1),
r AS (SELECT symbol, adjusted_close / lag(adjusted_close) OVER (PARTITION BY symbol ORDER BY ts) - 1 AS ret FROM b WHERE adjusted_close > 0),
s AS (SELECT symbol, count(ret) AS n, avg(ret) * 252 AS ann_return, stddev_samp(ret) * sqrt(252) AS ann_vol FROM r GROUP BY 1),
l AS (SELECT upper(trim(symbol)) AS symbol, exchange, status, asset_type FROM listings
      QUALIFY row_number() OVER (PARTITION BY upper(trim(symbol)) ORDER BY listing_id) = 1),
m AS (SELECT DISTINCT upper(trim(symbol)) AS symbol, lower(trim(sector)) AS sector FROM sector_map WHERE sector IS NOT NULL)
SELECT exchange, sector, row_number() OVER (PARTITION BY exchange, sector ORDER BY ann_return / ann_vol DESC, symbol) AS rank,
       symbol, n, ann_return, ann_vol, ann_return / ann_vol AS ratio
FROM s JOIN l USING (symbol) JOIN m USING (symbol)
WHERE n >= 2 AND ann_vol > 0 AND lower(status) = 'active' AND lower(asset_type) = 'stock' AND exchange IS NOT NULL
QUALIFY rank <= 15
