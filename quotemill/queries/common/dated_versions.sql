-- The bars within the calendar, each with the fund version valid on its date.
SELECT b.*, v.etf_key, v.category
FROM {bars} b
JOIN (
    SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY valid_from, etf_key) = 1 AS is_first
    FROM dim_etf
) v ON v.symbol = b.symbol
WHERE year(price_date) BETWEEN 2020 AND 2030
  AND (is_first OR valid_from <= price_date)
  AND (valid_to IS NULL OR price_date < valid_to)
QUALIFY 1 = rank() OVER (PARTITION BY b.symbol, price_date ORDER BY valid_from DESC, etf_key DESC)
