SELECT DISTINCT *
FROM price_feed f
WHERE symbol IS NOT NULL AND price_date IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM etl_watermark w WHERE w.symbol = f.symbol AND w.last_loaded_date >= f.price_date
)
