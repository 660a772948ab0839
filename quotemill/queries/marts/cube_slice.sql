SELECT * FROM {price_cube} WHERE is_year_subtotal = 0
