-- The stored bars, with close (c), return (ret) and spread in whole ten-thousandths.
SELECT *,
       (sign(c - o) * sign(o) * ((2000000 * abs(c - o) + abs(o)) // nullif(2 * abs(o), 0)))::HUGEINT
           AS ret,
       (sign(w) * sign(c) * ((2000000 * abs(w) + abs(c)) // nullif(2 * abs(c), 0)))::HUGEINT
           AS spread,
       (close - open)::DECIMAL(18, 4) AS daily_change,
       (ret::BIGINT * 0.0001)::DECIMAL(18, 4) AS daily_change_pct,
       (high - low)::DECIMAL(18, 4) AS daily_spread,
       (spread::BIGINT * 0.0001)::DECIMAL(18, 4) AS daily_spread_pct
FROM (
    SELECT *,
           (open::DECIMAL(24, 4) * 10000)::HUGEINT AS o,
           (close::DECIMAL(24, 4) * 10000)::HUGEINT AS c,
           ((high - low)::DECIMAL(24, 4) * 10000)::HUGEINT AS w
    FROM etf_prices
)
