,
normed AS (
    SELECT restaurant_id, restaurant_name,
           regexp_replace(regexp_replace(lower(restaurant_name), '[\s\p{Z}\x{1C}-\x{1F}\x{85}]+', ' ', 'g'),
                          '^[\s\p{Z}\x{1C}-\x{1F}\x{85}]+|[\s\p{Z}\x{1C}-\x{1F}\x{85}]+$', '', 'g') AS normalized_name
    FROM d_restaurant
)
SELECT n.restaurant_name, n.normalized_name, (SELECT count(*) FROM fact f WHERE f.restaurant_id = n.restaurant_id)::BIGINT AS order_count
FROM normed n
WHERE n.normalized_name IN (SELECT normalized_name FROM normed GROUP BY normalized_name HAVING count(*) >= 2)
