SELECT m.mode, count(*)::BIGINT AS order_count, avg(f.ratings)::DOUBLE AS avg_rating, avg(f.amount)::DOUBLE AS avg_amount
FROM fact f JOIN d_mode m USING (mode_id) GROUP BY m.mode
