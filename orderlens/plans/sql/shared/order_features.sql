WITH pay AS (
    SELECT order_id,
           CAST(sum(CAST(payment_value AS DECIMAL(18,2))) AS DOUBLE) AS payment_value_total,
           CAST(sum(CAST(payment_value AS DECIMAL(18,2))) AS DOUBLE) / count(payment_value) AS payment_value_avg,
           max(payment_installments) AS payment_installments_max,
           count(*) AS payment_count,
           (list(payment_type ORDER BY payment_sequential, payment_type) FILTER (WHERE payment_type IS NOT NULL))[1] AS payment_type
    FROM order_payments GROUP BY order_id
), enriched AS (
    SELECT i.order_id, i.order_item_id, i.product_id, i.seller_id, i.price, i.freight_value,
           p.product_category_name, t.product_category_name_english,
           p.product_name_lenght, p.product_description_lenght, p.product_photos_qty, p.product_weight_g,
           p.product_length_cm * p.product_height_cm * p.product_width_cm AS product_volume_cm3,
           s.seller_state
    FROM order_items i
    LEFT JOIN products p ON p.product_id = i.product_id
    LEFT JOIN category_translation t ON t.product_category_name = p.product_category_name
    LEFT JOIN sellers s ON s.seller_id = i.seller_id
), items AS (
    SELECT order_id,
           count(*) AS item_count,
           count(DISTINCT product_id) AS distinct_product_count,
           count(DISTINCT seller_id) AS distinct_seller_count,
           CAST(sum(CAST(price AS DECIMAL(18,2))) AS DOUBLE) AS price_total,
           CAST(sum(CAST(price AS DECIMAL(18,2))) AS DOUBLE) / count(price) AS price_avg,
           CAST(sum(CAST(freight_value AS DECIMAL(18,2))) AS DOUBLE) AS freight_value_total,
           CAST(sum(CAST(freight_value AS DECIMAL(18,2))) AS DOUBLE) / count(freight_value) AS freight_value_avg,
           sum(product_name_lenght) / count(product_name_lenght) AS product_name_lenght_avg,
           sum(product_description_lenght) / count(product_description_lenght) AS product_description_lenght_avg,
           sum(product_photos_qty) / count(product_photos_qty) AS product_photos_qty_avg,
           sum(product_weight_g) / count(product_weight_g) AS product_weight_g_avg,
           sum(product_volume_cm3) / count(product_volume_cm3) AS product_volume_cm3_avg,
           (list(product_category_name_english ORDER BY order_item_id, product_category_name_english)
                FILTER (WHERE product_category_name_english IS NOT NULL))[1] AS product_category_name_english,
           (list(seller_state ORDER BY order_item_id, seller_state) FILTER (WHERE seller_state IS NOT NULL))[1] AS seller_state
    FROM enriched GROUP BY order_id
), scores AS (
    SELECT order_id, sum((CASE WHEN regexp_full_match(trim(review_score, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(review_score, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS DOUBLE) END)) / count((CASE WHEN regexp_full_match(trim(review_score, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(review_score, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS DOUBLE) END)) AS review_score
    FROM order_reviews GROUP BY order_id
), base AS (
    SELECT order_id, customer_id, order_status,
           CAST((CAST(timezone('UTC', order_delivered_customer_date) AS DATE) - CAST(timezone('UTC', order_purchase_timestamp) AS DATE)) AS DOUBLE) AS delivery_days,
           CAST((CAST(timezone('UTC', order_estimated_delivery_date) AS DATE) - CAST(timezone('UTC', order_purchase_timestamp) AS DATE)) AS DOUBLE) AS estimated_delivery_days,
           CAST((CAST(timezone('UTC', order_delivered_customer_date) AS DATE) - CAST(timezone('UTC', order_estimated_delivery_date) AS DATE)) AS DOUBLE) AS delivery_delay_days,
           CAST(epoch_us(order_approved_at) - epoch_us(order_purchase_timestamp) AS DOUBLE) / 3600000000.0 AS approval_hours,
           CASE WHEN order_delivered_customer_date IS NULL OR order_estimated_delivery_date IS NULL THEN NULL
                WHEN order_delivered_customer_date > order_estimated_delivery_date THEN CAST(1 AS DOUBLE)
                ELSE CAST(0 AS DOUBLE) END AS is_late_delivery,
           CASE WHEN order_delivered_customer_date IS NOT NULL THEN CAST(1 AS DOUBLE) ELSE CAST(0 AS DOUBLE) END AS has_delivery_info,
           CAST(year(timezone('UTC', order_purchase_timestamp)) AS DOUBLE) AS purchase_year,
           CAST(month(timezone('UTC', order_purchase_timestamp)) AS DOUBLE) AS purchase_month,
           CAST(dayofweek(timezone('UTC', order_purchase_timestamp)) + 1 AS DOUBLE) AS purchase_dayofweek
    FROM order_headers
), features AS (
    SELECT b.order_id,
           CAST(sc.review_score AS DOUBLE) AS review_score,
           CASE WHEN sc.review_score >= 4 THEN CAST(1 AS DOUBLE) ELSE CAST(0 AS DOUBLE) END AS label,
           CAST(pay.payment_value_total AS DOUBLE) AS payment_value_total,
           CAST(pay.payment_value_avg AS DOUBLE) AS payment_value_avg,
           CAST(pay.payment_installments_max AS DOUBLE) AS payment_installments_max,
           CAST(pay.payment_count AS DOUBLE) AS payment_count,
           CAST(items.item_count AS DOUBLE) AS item_count,
           CAST(items.distinct_product_count AS DOUBLE) AS distinct_product_count,
           CAST(items.distinct_seller_count AS DOUBLE) AS distinct_seller_count,
           items.price_total, items.price_avg, items.freight_value_total, items.freight_value_avg,
           CASE WHEN items.price_total > 0 THEN items.freight_value_total / items.price_total END AS freight_ratio,
           items.product_name_lenght_avg, items.product_description_lenght_avg, items.product_photos_qty_avg,
           items.product_weight_g_avg, items.product_volume_cm3_avg,
           b.delivery_days, b.estimated_delivery_days, b.delivery_delay_days, b.approval_hours,
           b.is_late_delivery, b.has_delivery_info,
           CASE WHEN c.customer_state IS NOT NULL AND items.seller_state IS NOT NULL AND c.customer_state = items.seller_state
                THEN CAST(1 AS DOUBLE) ELSE CAST(0 AS DOUBLE) END AS same_customer_seller_state,
           b.purchase_year, b.purchase_month, b.purchase_dayofweek,
           (CASE WHEN b.order_status IS NULL OR trim(b.order_status, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) = '' THEN 'Unknown' ELSE b.order_status END) AS order_status,
           (CASE WHEN pay.payment_type IS NULL OR trim(pay.payment_type, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) = '' THEN 'Unknown' ELSE pay.payment_type END) AS payment_type,
           (CASE WHEN c.customer_state IS NULL OR trim(c.customer_state, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) = '' THEN 'Unknown' ELSE c.customer_state END) AS customer_state,
           (CASE WHEN items.seller_state IS NULL OR trim(items.seller_state, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) = '' THEN 'Unknown' ELSE items.seller_state END) AS seller_state,
           (CASE WHEN items.product_category_name_english IS NULL OR trim(items.product_category_name_english, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) = '' THEN 'Unknown' ELSE items.product_category_name_english END) AS product_category_name_english
    FROM base b
    JOIN scores sc ON sc.order_id = b.order_id
    LEFT JOIN customers c ON c.customer_id = b.customer_id
    LEFT JOIN pay ON pay.order_id = b.order_id
    LEFT JOIN items ON items.order_id = b.order_id
), tagged AS (
    SELECT *, CASE WHEN ('0x' || substr(md5('42:' || order_id), 1, 8))::UBIGINT % 100 < 80
                   THEN 'train' ELSE 'test' END AS split
    FROM features
)
