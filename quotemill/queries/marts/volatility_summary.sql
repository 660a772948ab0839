SELECT symbol, volatility_stddev, return_30d_pct FROM {volatility_ranking}
ORDER BY 2 DESC NULLS FIRST, 1
