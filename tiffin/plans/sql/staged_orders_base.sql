-- Shared steps for the DuckDB statements of the jobs: accepted files, their
-- distinct lines typed, each line cleaned with its reasons and content id,
-- staged and classified orders, the four dimensions and the order fact.
accepted AS (
    SELECT file_id, ds
    FROM (
        SELECT file_id, ds,
               list_transform(coalesce(header, []::VARCHAR[]),
                   lambda h, i: CASE WHEN i = 1 AND starts_with(h, chr(65279)) THEN substr(h, 2) ELSE h END) AS hdr
        FROM drop_files
    )
    WHERE len(list_filter(['Customer_id', 'date', 'time', 'order_id', 'items', 'amount', 'mode', 'restaurnt', 'Status', 'ratings', 'feedback'],
                          lambda r: NOT coalesce(list_contains(hdr, r), false))) = 0
),
raw_rows AS (
    SELECT d.* FROM order_drops d WHERE d.file_id IN (SELECT file_id FROM accepted)
),
lines AS (
    SELECT DISTINCT ON (file_id, src_line) * FROM raw_rows
),
typed AS (
    SELECT file_id, src_line, ds,
        CASE WHEN Customer_id IS NULL OR Customer_id IN ('', 'NA', 'N/A', 'null', 'NaN', 'None') THEN '' ELSE Customer_id END AS Customer_id,
        CASE WHEN "date" IS NULL OR "date" IN ('', 'NA', 'N/A', 'null', 'NaN', 'None') THEN '' ELSE "date" END AS "date",
        CASE WHEN "time" IS NULL OR "time" IN ('', 'NA', 'N/A', 'null', 'NaN', 'None') THEN '' ELSE "time" END AS "time",
        CASE WHEN order_id IS NULL OR order_id IN ('', 'NA', 'N/A', 'null', 'NaN', 'None') THEN '' ELSE order_id END AS order_id,
        [CASE WHEN items IS NULL OR items IN ('', 'NA', 'N/A', 'null', 'NaN', 'None') THEN '' ELSE items END] AS items,
        coalesce(CASE WHEN NOT (amount IS NULL OR amount IN ('', 'NA', 'N/A', 'null', 'NaN', 'None'))
                      THEN try_cast(trunc(try_cast(amount AS DOUBLE)) AS INTEGER) END, 0) AS amount,
        CASE WHEN mode IS NULL OR mode IN ('', 'NA', 'N/A', 'null', 'NaN', 'None') THEN '' ELSE mode END AS mode,
        CASE WHEN restaurnt IS NULL OR restaurnt IN ('', 'NA', 'N/A', 'null', 'NaN', 'None') THEN '' ELSE restaurnt END AS restaurnt,
        CASE WHEN Status IS NULL OR Status IN ('', 'NA', 'N/A', 'null', 'NaN', 'None') THEN '' ELSE Status END AS Status,
        CASE WHEN NOT (ratings IS NULL OR ratings IN ('', 'NA', 'N/A', 'null', 'NaN', 'None'))
             THEN try_cast(trunc(try_cast(ratings AS DOUBLE)) AS INTEGER) END AS ratings,
        CASE WHEN feedback IS NULL OR feedback IN ('', 'NA', 'N/A', 'null', 'NaN', 'None') THEN '' ELSE feedback END AS feedback
    FROM lines
),
cleaned AS (
    SELECT file_id, src_line, ds,
        trim(Customer_id, ' ') AS customer_id,
        coalesce(try_strptime("date", '%Y-%m-%d'), try_strptime("date", '%d/%m/%Y'), try_strptime("date", '%m/%d/%Y'),
                 try_strptime("date", '%Y%m%d'), try_strptime("date", '%d %b %Y'), try_strptime("date", '%Y-%m-%d %H:%M:%S'))::DATE AS order_date,
        strftime(try_strptime(replace("time", '.', ':'), '%H:%M:%S'), '%H:%M:%S') AS order_time,
        list_filter(list_transform(string_split(items[1], ':'),
                                   lambda x: regexp_replace(trim(lower(x), ' '), '[^a-zA-Z ]', '', 'g')),
                    lambda x: x <> '') AS items,
        upper(substr(trim(mode, ' '), 1, 1)) || lower(substr(trim(mode, ' '), 2)) AS mode,
        trim(restaurnt, ' ') AS restaurant,
        amount,
        CASE trim(lower(Status), ' ')
            WHEN 'delivered' THEN 'Delivered' WHEN 'cancelled' THEN 'Cancelled'
            WHEN 'not delivered' THEN 'Not delivered' WHEN 'on hold' THEN 'On Hold' ELSE Status END AS order_status,
        CASE WHEN ratings < 1 THEN 1 WHEN ratings > 5 THEN 5 ELSE ratings END AS ratings,
        trim(feedback, ' ') AS feedback
    FROM typed
),
staged_lines AS (
    SELECT *,
        list_filter([CASE WHEN order_date IS NULL THEN 'date' END,
                     CASE WHEN order_time IS NULL THEN 'time' END,
                     CASE WHEN mode NOT IN ('Online', 'Cash', 'Wallet', 'Card') THEN 'mode' END,
                     CASE WHEN order_status NOT IN ('Delivered', 'Cancelled', 'Not delivered', 'On Hold') THEN 'status' END],
                    lambda x: x IS NOT NULL) AS reasons,
        upper(md5(
            coalesce(length(customer_id)::VARCHAR || ':' || customer_id, '~') ||
            coalesce(length(strftime(order_date, '%Y-%m-%d'))::VARCHAR || ':' || strftime(order_date, '%Y-%m-%d'), '~') ||
            coalesce(length(order_time)::VARCHAR || ':' || order_time, '~') ||
            coalesce(length(amount::VARCHAR)::VARCHAR || ':' || amount::VARCHAR, '~') ||
            coalesce(length(array_to_string(items, ':'))::VARCHAR || ':' || array_to_string(items, ':'), '~') ||
            coalesce(length(restaurant)::VARCHAR || ':' || restaurant, '~') ||
            coalesce(length(mode)::VARCHAR || ':' || mode, '~') ||
            coalesce(length(order_status)::VARCHAR || ':' || order_status, '~') ||
            coalesce(length(ratings::VARCHAR)::VARCHAR || ':' || ratings::VARCHAR, '~') ||
            coalesce(length(feedback)::VARCHAR || ':' || feedback, '~')
        )) AS order_id
    FROM cleaned
),
stg AS (
    SELECT DISTINCT customer_id, order_date, order_time, order_id, items, mode, restaurant, amount, order_status, ratings, feedback
    FROM staged_lines WHERE len(reasons) = 0
),
classified AS (
    SELECT *,
        CASE feedback
            WHEN 'Stale food' THEN 'Merchant (Food Quality)' WHEN 'Food not good' THEN 'Merchant (Food Quality)'
            WHEN 'Late delivery' THEN 'Platform(Logistics)' WHEN 'Delivery boy didnt come at doorstep' THEN 'Platform(Logistics)'
            WHEN 'Fast delivery' THEN 'Platform(Logistics)'
            WHEN 'Difficult to order' THEN 'App & System' WHEN 'Complicated procedure' THEN 'App & System'
            WHEN 'Coupon applied' THEN 'App & System' WHEN 'Easy to order' THEN 'App & System' WHEN 'Will order again' THEN 'App & System'
            WHEN 'High price' THEN 'Pricing' WHEN 'Cheap and best' THEN 'Pricing' WHEN 'Worth' THEN 'Pricing'
            WHEN 'Awesome experience' THEN 'Overall' WHEN 'Good service' THEN 'Overall' WHEN 'Nice' THEN 'Overall'
            ELSE 'Unclassified' END AS category,
        CASE
            WHEN feedback IN ('Fast delivery', 'Easy to order', 'Will order again', 'Cheap and best', 'Worth',
                              'Awesome experience', 'Good service', 'Nice') THEN 'Positive'
            WHEN feedback IN ('Stale food', 'Food not good', 'Late delivery', 'Delivery boy didnt come at doorstep',
                              'Difficult to order', 'Complicated procedure', 'Coupon applied', 'High price') THEN 'Negative'
            ELSE 'Unclassified' END AS feedback_sentiment
    FROM stg
),
d_restaurant AS (
    SELECT ('0x' || substr(md5(restaurant_name), 1, 15))::BIGINT AS restaurant_id, restaurant_name
    FROM (SELECT DISTINCT restaurant AS restaurant_name FROM classified)
),
d_status AS (
    SELECT ('0x' || substr(md5(order_status), 1, 15))::BIGINT AS order_status_id, order_status
    FROM (SELECT DISTINCT order_status FROM classified)
),
d_mode AS (
    SELECT ('0x' || substr(md5(mode), 1, 15))::BIGINT AS mode_id, mode
    FROM (SELECT DISTINCT mode FROM classified)
),
d_category AS (
    SELECT ('0x' || substr(md5(category), 1, 15))::BIGINT AS category_id, category
    FROM (SELECT DISTINCT category FROM classified)
),
fact AS (
    SELECT c.order_id, c.customer_id, r.restaurant_id, s.order_status_id, m.mode_id, k.category_id,
           c.order_date, c.order_time, c.amount, c.ratings, c.feedback, c.feedback_sentiment
    FROM classified c
    LEFT JOIN d_restaurant r ON c.restaurant = r.restaurant_name
    LEFT JOIN d_status s ON c.order_status = s.order_status
    LEFT JOIN d_mode m ON c.mode = m.mode
    LEFT JOIN d_category k ON c.category = k.category
),
hist AS (
    SELECT ratings, count(ratings) AS order_ratings FROM fact GROUP BY ratings
),
top_app AS (
    SELECT feedback_sentiment, feedback, order_count FROM (
        SELECT feedback_sentiment, feedback, order_count,
               row_number() OVER (PARTITION BY feedback_sentiment ORDER BY order_count DESC, feedback ASC) AS rnk
        FROM (
            SELECT f.feedback_sentiment, f.feedback, count(f.order_id) AS order_count
            FROM fact f JOIN d_category k USING (category_id)
            WHERE k.category = 'App & System'
            GROUP BY f.feedback_sentiment, f.feedback
        )
    ) WHERE rnk <= 5
),
detail AS (
    SELECT f.ratings, f.feedback_sentiment, k.category, f.feedback, f.order_id
    FROM fact f LEFT JOIN d_category k USING (category_id)
)
