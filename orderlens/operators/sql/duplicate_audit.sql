-- Row count against distinct whole rows per batch table.
SELECT 'customers' AS table_name, CAST((SELECT count(*) FROM customers) AS BIGINT) AS rows_before, CAST((SELECT count(*) FROM (SELECT DISTINCT "customer_id", "customer_unique_id", "customer_zip_code_prefix", "customer_city", "customer_state" FROM customers)) AS BIGINT) AS rows_after, CAST((SELECT count(*) FROM customers) - (SELECT count(*) FROM (SELECT DISTINCT "customer_id", "customer_unique_id", "customer_zip_code_prefix", "customer_city", "customer_state" FROM customers)) AS BIGINT) AS duplicate_rows
UNION ALL
SELECT 'order_headers' AS table_name, CAST((SELECT count(*) FROM order_headers) AS BIGINT) AS rows_before, CAST((SELECT count(*) FROM (SELECT DISTINCT "order_id", "customer_id", "order_status", "order_purchase_timestamp", "order_approved_at", "order_delivered_carrier_date", "order_delivered_customer_date", "order_estimated_delivery_date" FROM order_headers)) AS BIGINT) AS rows_after, CAST((SELECT count(*) FROM order_headers) - (SELECT count(*) FROM (SELECT DISTINCT "order_id", "customer_id", "order_status", "order_purchase_timestamp", "order_approved_at", "order_delivered_carrier_date", "order_delivered_customer_date", "order_estimated_delivery_date" FROM order_headers)) AS BIGINT) AS duplicate_rows
UNION ALL
SELECT 'order_items' AS table_name, CAST((SELECT count(*) FROM order_items) AS BIGINT) AS rows_before, CAST((SELECT count(*) FROM (SELECT DISTINCT "order_id", "order_item_id", "product_id", "seller_id", "shipping_limit_date", "price", "freight_value" FROM order_items)) AS BIGINT) AS rows_after, CAST((SELECT count(*) FROM order_items) - (SELECT count(*) FROM (SELECT DISTINCT "order_id", "order_item_id", "product_id", "seller_id", "shipping_limit_date", "price", "freight_value" FROM order_items)) AS BIGINT) AS duplicate_rows
UNION ALL
SELECT 'order_payments' AS table_name, CAST((SELECT count(*) FROM order_payments) AS BIGINT) AS rows_before, CAST((SELECT count(*) FROM (SELECT DISTINCT "order_id", "payment_sequential", "payment_type", "payment_installments", "payment_value" FROM order_payments)) AS BIGINT) AS rows_after, CAST((SELECT count(*) FROM order_payments) - (SELECT count(*) FROM (SELECT DISTINCT "order_id", "payment_sequential", "payment_type", "payment_installments", "payment_value" FROM order_payments)) AS BIGINT) AS duplicate_rows
UNION ALL
SELECT 'order_reviews' AS table_name, CAST((SELECT count(*) FROM order_reviews) AS BIGINT) AS rows_before, CAST((SELECT count(*) FROM (SELECT DISTINCT "review_id", "order_id", "review_score", "review_comment_title", "review_comment_message", "review_creation_date", "review_answer_timestamp" FROM order_reviews)) AS BIGINT) AS rows_after, CAST((SELECT count(*) FROM order_reviews) - (SELECT count(*) FROM (SELECT DISTINCT "review_id", "order_id", "review_score", "review_comment_title", "review_comment_message", "review_creation_date", "review_answer_timestamp" FROM order_reviews)) AS BIGINT) AS duplicate_rows
UNION ALL
SELECT 'products' AS table_name, CAST((SELECT count(*) FROM products) AS BIGINT) AS rows_before, CAST((SELECT count(*) FROM (SELECT DISTINCT "product_id", "product_category_name", "product_name_lenght", "product_description_lenght", "product_photos_qty", "product_weight_g", "product_length_cm", "product_height_cm", "product_width_cm" FROM products)) AS BIGINT) AS rows_after, CAST((SELECT count(*) FROM products) - (SELECT count(*) FROM (SELECT DISTINCT "product_id", "product_category_name", "product_name_lenght", "product_description_lenght", "product_photos_qty", "product_weight_g", "product_length_cm", "product_height_cm", "product_width_cm" FROM products)) AS BIGINT) AS duplicate_rows
UNION ALL
SELECT 'sellers' AS table_name, CAST((SELECT count(*) FROM sellers) AS BIGINT) AS rows_before, CAST((SELECT count(*) FROM (SELECT DISTINCT "seller_id", "seller_zip_code_prefix", "seller_city", "seller_state" FROM sellers)) AS BIGINT) AS rows_after, CAST((SELECT count(*) FROM sellers) - (SELECT count(*) FROM (SELECT DISTINCT "seller_id", "seller_zip_code_prefix", "seller_city", "seller_state" FROM sellers)) AS BIGINT) AS duplicate_rows
UNION ALL
SELECT 'category_translation' AS table_name, CAST((SELECT count(*) FROM category_translation) AS BIGINT) AS rows_before, CAST((SELECT count(*) FROM (SELECT DISTINCT "product_category_name", "product_category_name_english" FROM category_translation)) AS BIGINT) AS rows_after, CAST((SELECT count(*) FROM category_translation) - (SELECT count(*) FROM (SELECT DISTINCT "product_category_name", "product_category_name_english" FROM category_translation)) AS BIGINT) AS duplicate_rows
UNION ALL
SELECT 'geolocation' AS table_name, CAST((SELECT count(*) FROM geolocation) AS BIGINT) AS rows_before, CAST((SELECT count(*) FROM (SELECT DISTINCT "geolocation_zip_code_prefix", "geolocation_lat", "geolocation_lng", "geolocation_city", "geolocation_state" FROM geolocation)) AS BIGINT) AS rows_after, CAST((SELECT count(*) FROM geolocation) - (SELECT count(*) FROM (SELECT DISTINCT "geolocation_zip_code_prefix", "geolocation_lat", "geolocation_lng", "geolocation_city", "geolocation_state" FROM geolocation)) AS BIGINT) AS duplicate_rows
