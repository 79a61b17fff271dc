SELECT * FROM ${normalize_tick_frames}
