SELECT symbol, price_date, n AS observations,
       sqrt((n * squares - total * total)::DOUBLE / nullif(n * (n - 1), 0)) / 10000 AS volatility,
       ((sign(c - base) * sign(base)
           * ((2000000 * abs(c - base) + abs(base)) // nullif(2 * abs(base), 0)))
           ::BIGINT * 0.0001)::DECIMAL(18, 4) AS return_30d_pct
FROM (
    SELECT symbol, price_date, c, first(c) OVER past AS base, count(ret) OVER past AS n,
           sum(ret) OVER past AS total, sum(ret * ret) OVER past AS squares
    FROM {bars}
    WINDOW past AS (PARTITION BY symbol ORDER BY price_date RANGE INTERVAL 30 DAYS PRECEDING)
)
