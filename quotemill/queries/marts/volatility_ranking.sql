WITH funds AS (
    SELECT symbol, etf_name, category, count(*) AS trading_days,
           arg_max(close, price_date) AS latest_close,
           min(close) AS period_low, max(close) AS period_high,
           arg_min(c, price_date) AS base, arg_max(c, price_date) - base AS gain,
           sqrt((count(ret) * sum(ret * ret) - sum(ret) * sum(ret))::DOUBLE
                / nullif(count(ret) * (count(ret) - 1), 0)) AS deviation,
           sum(spread) AS spreads, nullif(count(spread), 0) AS spread_days, sum(volume) AS shares
    FROM {fund_bars}
    WHERE price_date >= DATE '2024-01-16'
    GROUP BY symbol, etf_name, category
)
SELECT symbol, etf_name, category, trading_days, latest_close, period_low, period_high,
       ((sign(gain) * sign(base) * ((2000000 * abs(gain) + abs(base)) // nullif(2 * abs(base), 0)))
           ::BIGINT * 0.0001)::DECIMAL(18, 4) AS return_30d_pct,
       (round(deviation)::BIGINT * 0.0001)::DECIMAL(18, 4) AS volatility_stddev,
       ((sign(spreads) * ((2 * abs(spreads) + spread_days) // (2 * spread_days)))
           ::BIGINT * 0.0001)::DECIMAL(18, 4) AS avg_spread_pct,
       (sign(shares) * ((2 * abs(shares) + trading_days) // (2 * trading_days)))::BIGINT
           AS avg_daily_volume,
       rank() OVER (ORDER BY deviation NULLS LAST) AS stability_rank
FROM funds
