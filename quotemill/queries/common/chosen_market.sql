-- The market to which every fact row belongs.
SELECT market_key, market_code
FROM dim_market
WHERE contains(lower(market_code), 'nyse')
ORDER BY market_key
LIMIT 1
