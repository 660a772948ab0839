SELECT feed_id, symbol, price_date, daily_change_pct, volatility_stddev
FROM (WITH etf_prices AS {valid_feed} SELECT * FROM {bars}) JOIN {volatility_ranking} USING (symbol)
WHERE price_date > DATE '2024-02-15' AND volatility_stddev > 0
  AND abs(daily_change_pct) > 3 * volatility_stddev::DECIMAL(24, 4)
