SELECT price_date AS full_date, symbol, etf_name, category, daily_change_pct
FROM {fund_bars}
QUALIFY ret = max(ret) OVER (PARTITION BY price_date)
