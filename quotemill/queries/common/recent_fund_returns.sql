-- The last 90 days' returns of current funds.
SELECT symbol, category, index_tracked, price_date, ret
FROM {fund_bars}
WHERE price_date BETWEEN DATE '2023-11-17' AND DATE '2024-02-15' AND ret IS NOT NULL
