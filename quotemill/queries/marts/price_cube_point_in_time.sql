WITH cube_bars AS {dated_versions} SELECT * FROM {roll_ups}
