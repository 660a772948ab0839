SELECT symbol, correlation_vs_spy, correlation_label FROM {benchmark_correlation}
ORDER BY 2 DESC NULLS FIRST, 1
