SELECT * FROM d_category
