-- The bars within the calendar, with the attributes of their fund's current version.
SELECT *
FROM {bars} JOIN {current_funds} USING (symbol)
WHERE year(price_date) BETWEEN 2020 AND 2030
