SELECT year, quarter, symbol, trading_days, avg_return_pct
FROM {volatility_by_quarter}
QUALIFY avg_return_pct = max(avg_return_pct) OVER (PARTITION BY year, quarter)
