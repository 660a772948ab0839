SELECT price_date AS full_date, symbol, close FROM {fund_bars} ORDER BY full_date, symbol
