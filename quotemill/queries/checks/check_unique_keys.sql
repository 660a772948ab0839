SELECT symbol, price_date, count(*) AS row_count, count(DISTINCT feed_id) AS deliveries,
       count(DISTINCT (open, high, low, close, volume)) AS variants
FROM price_feed
WHERE symbol IS NOT NULL AND price_date IS NOT NULL
GROUP BY symbol, price_date
HAVING count(*) > 1
