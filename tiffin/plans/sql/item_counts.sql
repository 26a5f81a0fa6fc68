SELECT item, count(*)::BIGINT AS item_count, count(DISTINCT rid)::BIGINT AS order_count
FROM (SELECT row_number() OVER () AS rid, unnest(items) AS item FROM stg) GROUP BY item
