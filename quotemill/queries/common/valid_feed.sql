-- The distinct deliveries that the price table can hold.
SELECT DISTINCT
       feed_id, batch_id, symbol, price_date,
       try_cast(open AS DECIMAL(12, 4)) AS open, try_cast(high AS DECIMAL(12, 4)) AS high,
       try_cast(low AS DECIMAL(12, 4)) AS low, try_cast(close AS DECIMAL(12, 4)) AS close,
       volume, fetched_at
FROM price_feed f
WHERE length(symbol) <= 10 AND price_date IS NOT NULL AND volume IS NOT NULL
  AND abs(f.open) < 100000000 AND abs(f.high) < 100000000
  AND abs(f.low) < 100000000 AND abs(f.close) < 100000000
