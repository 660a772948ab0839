-- The stored bars whose prices are possible.
SELECT * FROM etf_prices WHERE low > 0 AND open BETWEEN low AND high AND close BETWEEN low AND high
