SELECT * FROM d_mode
