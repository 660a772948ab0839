WITH etf_prices AS {winning_deliveries}
SELECT price_date, symbol, daily_change_pct,
       rank() OVER (PARTITION BY price_date ORDER BY ret DESC) AS daily_rank
FROM {bars}
WHERE ret IS NOT NULL
QUALIFY daily_rank <= 3
