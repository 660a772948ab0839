SELECT symbol, try_cast(year AS INTEGER) AS year, try_cast(quarter AS INTEGER) AS quarter,
       trading_days, avg_return_pct, volatility_stddev
FROM {price_cube}
WHERE is_symbol_subtotal + is_category_subtotal + is_year_subtotal + is_quarter_subtotal = 0
