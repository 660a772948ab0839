SELECT symbol, count(*) AS row_count, min(price_date) AS first_date, max(price_date) AS last_date
FROM price_feed
WHERE symbol IS NOT NULL AND symbol NOT IN (SELECT symbol FROM etf_metadata)
GROUP BY symbol
