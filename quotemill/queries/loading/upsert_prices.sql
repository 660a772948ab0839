SELECT * FROM etf_prices ANTI JOIN {winning_deliveries} USING (symbol, price_date)
UNION ALL
SELECT * EXCLUDE (feed_id, batch_id) FROM {winning_deliveries}
