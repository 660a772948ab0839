SELECT symbol, price_date, open, high, low, close, volume,
       daily_change, daily_change_pct, daily_spread, daily_spread_pct, fetched_at
FROM {bars}
