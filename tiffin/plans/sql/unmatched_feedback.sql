SELECT u.feedback, u.order_count, p.phrase AS near_phrase
FROM (SELECT feedback, count(*)::BIGINT AS order_count FROM classified WHERE category = 'Unclassified' GROUP BY feedback) u
LEFT JOIN (SELECT unnest(['Stale food', 'Food not good', 'Late delivery', 'Delivery boy didnt come at doorstep', 'Fast delivery',
                          'Difficult to order', 'Complicated procedure', 'Coupon applied', 'Easy to order', 'Will order again',
                          'High price', 'Cheap and best', 'Worth', 'Awesome experience', 'Good service', 'Nice']) AS phrase) p
  ON lower(p.phrase) = regexp_replace(lower(u.feedback), '^[\s\p{Z}\x{1C}-\x{1F}\x{85}]+|[\s\p{Z}\x{1C}-\x{1F}\x{85}]+$', '', 'g')
