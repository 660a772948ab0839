SELECT *
FROM (
    SELECT symbol, price_date, unnest([
        CASE WHEN open <= 0 OR high <= 0 OR low <= 0 OR close <= 0 THEN 'price_not_positive' END,
        CASE WHEN high < low THEN 'high_below_low' END,
        CASE WHEN open NOT BETWEEN low AND high THEN 'open_outside_range' END,
        CASE WHEN close NOT BETWEEN low AND high THEN 'close_outside_range' END,
        CASE WHEN volume < 0 THEN 'negative_volume' END,
        CASE WHEN isodow(price_date) > 5 THEN 'weekend' END]) AS problem
    FROM etf_prices
)
WHERE problem IS NOT NULL
