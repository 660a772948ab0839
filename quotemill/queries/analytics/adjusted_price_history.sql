SELECT symbol, price_date, close, split_factor,
       open / split_factor AS adj_open, high / split_factor AS adj_high,
       low / split_factor AS adj_low, close / split_factor AS adj_close,
       if(volume >= 0, volume * split_factor, NULL) AS adj_volume
FROM (
    SELECT b.*, coalesce(product(s.shares_per_share), 1) AS split_factor
    FROM {sound_bars} b
    LEFT JOIN {suspected_splits} s ON s.symbol = b.symbol AND s.price_date > b.price_date
    GROUP BY ALL
)
