SELECT batch_id, symbol, count(*) FILTER (is_new) AS inserted,
       count(*) FILTER (NOT is_new) AS updated, max(price_date) AS latest_date
FROM (
    SELECT batch_id, symbol, price_date,
           p.close IS NULL
               AND feed_id = min(feed_id) OVER (PARTITION BY symbol, price_date) AS is_new
    FROM {valid_feed} f LEFT JOIN etf_prices p USING (symbol, price_date)
)
GROUP BY batch_id, symbol
