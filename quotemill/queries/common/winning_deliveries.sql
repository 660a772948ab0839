-- Each bar's last valid delivery.
SELECT * FROM {valid_feed} QUALIFY feed_id = max(feed_id) OVER (PARTITION BY symbol, price_date)
