SELECT strftime(price_date, '%Y%m%d')::INTEGER AS date_key, etf_key,
       (SELECT market_key FROM {chosen_market}) AS market_key,
       open, high, low, close, volume, daily_change, daily_change_pct, daily_spread,
       daily_spread_pct, TIMESTAMP '2024-02-15 22:00:00' AS loaded_at
FROM {dated_versions}
WHERE EXISTS {chosen_market}
