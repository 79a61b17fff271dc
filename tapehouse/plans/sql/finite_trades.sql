SELECT * FROM ${first_ticks} WHERE isfinite(price) AND isfinite(size)
