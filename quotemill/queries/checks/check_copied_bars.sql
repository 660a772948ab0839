WITH equal AS (
    SELECT own.symbol, price_date, min(other.symbol) AS partner
    FROM etf_prices own JOIN etf_prices other USING (price_date, open, high, low, close)
    WHERE own.symbol <> other.symbol AND high > low
    GROUP BY ALL
)
SELECT symbol, first(partner ORDER BY bars DESC, partner) AS same_as, count(*) AS equal_bars,
       min(price_date) AS first_date, max(price_date) AS last_date
FROM (SELECT *, count(*) OVER (PARTITION BY symbol, partner) AS bars FROM equal)
GROUP BY symbol
HAVING count(*) >= 20
