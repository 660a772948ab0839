-- Each symbol's current version.
SELECT * FROM dim_etf WHERE is_current QUALIFY etf_key = max(etf_key) OVER (PARTITION BY symbol)
