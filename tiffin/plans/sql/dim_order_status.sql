SELECT * FROM d_status
