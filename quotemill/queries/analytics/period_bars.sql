SELECT * EXCLUDE (base, gain),
       ((sign(gain) * sign(base) * ((2000000 * abs(gain) + abs(base)) // nullif(2 * abs(base), 0)))
           ::BIGINT * 0.0001)::DECIMAL(18, 4) AS return_pct
FROM (
    SELECT symbol, grain, date_trunc(grain, price_date)::DATE AS period_start,
           arg_min(open, price_date) AS open, max(high) AS high, min(low) AS low,
           arg_max(close, price_date) AS close, sum(volume)::DECIMAL(38, 0) AS total_volume,
           count(*) AS trading_days,
           arg_min(c, price_date) AS base, arg_max(c, price_date) - base AS gain
    FROM (SELECT *, unnest(['week', 'month', 'quarter']) AS grain FROM {bars})
    GROUP BY symbol, grain, period_start
)
