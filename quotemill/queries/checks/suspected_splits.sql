WITH ratios(many, few, percent) AS (
    VALUES (5, 4, 1), (4, 3, 1), (3, 2, 2), (5, 2, 2)
    UNION ALL
    SELECT unnest([2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 25, 30, 40, 50, 100]), 1, 3
),
calm AS (SELECT * FROM {sound_bars} WHERE close BETWEEN 0.75 * open AND 1.25 * open),
jumps AS (
    SELECT now.symbol, now.price_date, past.close AS previous_close, now.open
    FROM calm now
    ASOF JOIN etf_prices last ON now.symbol = last.symbol AND now.price_date > last.price_date
    JOIN calm past ON past.symbol = last.symbol AND past.price_date = last.price_date
    WHERE now.price_date - past.price_date <= 5
)
SELECT jumps.*, if(previous_close > open, many, few) AS new_shares,
       if(previous_close > open, few, many) AS old_shares, new_shares / old_shares AS shares_per_share
FROM jumps JOIN ratios
  ON 100 * few * greatest(previous_close, open)
     BETWEEN (100 - percent) * many * least(previous_close, open)
         AND (100 + percent) * many * least(previous_close, open)
