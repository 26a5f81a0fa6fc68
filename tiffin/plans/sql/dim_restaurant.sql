SELECT * FROM d_restaurant
