SELECT * FROM etf_prices ORDER BY price_date DESC, symbol LIMIT 20
