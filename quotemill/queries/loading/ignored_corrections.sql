SELECT symbol, price_date, if(p.close IS NULL, 'missing', 'changed') AS kind, feed_id,
       p.close AS stored_close, f.close AS feed_close,
       p.volume AS stored_volume, f.volume AS feed_volume
FROM {winning_deliveries} f
JOIN etl_watermark USING (symbol)
LEFT JOIN etf_prices p USING (symbol, price_date)
WHERE price_date <= last_loaded_date
  AND (p.close IS NULL OR p.open <> f.open OR p.high <> f.high OR p.low <> f.low
       OR p.close <> f.close OR p.volume <> f.volume)
