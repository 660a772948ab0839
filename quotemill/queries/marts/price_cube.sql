WITH cube_bars AS {fund_bars} SELECT * FROM {roll_ups}
