SELECT model, row_count, ifnull(total, 0)::DECIMAL(38, 0) AS control_total
FROM (
    SELECT 'stage_prices', count(*), sum(volume) FROM {stage_prices}
    UNION ALL SELECT 'fact_prices', count(*), sum(volume) FROM {fact_prices}
    UNION ALL SELECT 'daily_performance', count(*), sum(daily_rank)
        FROM {daily_performance} WHERE EXISTS {chosen_market}
    UNION ALL SELECT 'volatility_ranking', count(*), sum(trading_days)
        FROM {volatility_ranking} WHERE EXISTS {chosen_market}
    UNION ALL SELECT 'benchmark_correlation', count(*), sum(observations)
        FROM {benchmark_correlation} WHERE EXISTS {chosen_market}
    UNION ALL SELECT 'price_cube', greatest(count(*), 1), sum(trading_days)
        FROM {price_cube} WHERE EXISTS {chosen_market}
) models(model, row_count, total)
