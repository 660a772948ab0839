SELECT symbol, volatility_stddev AS risk,
       if(symbol = 'SPY', 1, correlation_vs_spy)::DECIMAL(18, 4) AS correlation,
       abs(if(symbol = 'SPY', return_30d_pct::DECIMAL(24, 4) * 0.01, avg_daily_return))
           ::DECIMAL(20, 6) AS return_size,
       ifnull(c.correlation_label, 'Benchmark') AS correlation_label
FROM {volatility_ranking} v LEFT JOIN {benchmark_correlation} c USING (symbol)
WHERE symbol = 'SPY' OR observations IS NOT NULL
ORDER BY correlation DESC NULLS FIRST, symbol
