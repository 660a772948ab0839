SELECT symbol, last_loaded_date, updated_at
FROM (
    SELECT *, 0 AS preference FROM etl_watermark
    UNION ALL
    SELECT symbol, price_date, TIMESTAMP '2024-03-08 22:00:00', 1 FROM {valid_feed}
)
QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY last_loaded_date DESC, preference) = 1
