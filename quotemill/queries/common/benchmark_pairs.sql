-- The other funds' returns beside the benchmark's (spy), on the dates on which both have a bar.
SELECT b.symbol, b.price_date, b.ret, s.ret AS spy
FROM {bars} b JOIN {bars} s ON s.price_date = b.price_date AND s.symbol = 'SPY'
WHERE b.symbol <> 'SPY'
