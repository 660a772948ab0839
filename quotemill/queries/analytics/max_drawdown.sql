WITH troughs AS (
    SELECT symbol, price_date AS trough_date, peak,
           (2000000 * (peak - c) + peak) // (2 * peak) AS fall
    FROM (
        SELECT *, max(c) OVER (PARTITION BY symbol ORDER BY price_date) AS peak
        FROM {bars} WHERE close > 0
    )
    QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY fall DESC, price_date) = 1
)
SELECT symbol, (fall::BIGINT * 0.0001)::DECIMAL(18, 4) AS max_drawdown_pct,
       max(price_date) FILTER (price_date <= trough_date AND c = peak) AS peak_date, trough_date,
       min(price_date) FILTER (price_date > trough_date AND c >= peak) AS recovery_date
FROM troughs JOIN {bars} USING (symbol)
GROUP BY symbol, fall, trough_date
