-- Every declared column of the nine batch tables with its position, type and nullability.
SELECT 'customers' AS table_name, 'customer_id' AS column_name, CAST(1 AS INTEGER) AS column_position, CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' WHEN 'DOUBLE' THEN 'double' WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp' WHEN 'BIGINT' THEN 'bigint' ELSE lower(data_type) END AS data_type, true AS nullable FROM information_schema.columns WHERE table_name = 'customers' AND column_name = 'customer_id'
UNION ALL
SELECT 'customers' AS table_name, 'customer_unique_id' AS column_name, CAST(2 AS INTEGER) AS column_position, CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' WHEN 'DOUBLE' THEN 'double' WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp' WHEN 'BIGINT' THEN 'bigint' ELSE lower(data_type) END AS data_type, true AS nullable FROM information_schema.columns WHERE table_name = 'customers' AND column_name = 'customer_unique_id'
UNION ALL
SELECT 'customers' AS table_name, 'customer_zip_code_prefix' AS column_name, CAST(3 AS INTEGER) AS column_position, CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' WHEN 'DOUBLE' THEN 'double' WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp' WHEN 'BIGINT' THEN 'bigint' ELSE lower(data_type) END AS data_type, true AS nullable FROM information_schema.columns WHERE table_name = 'customers' AND column_name = 'customer_zip_code_prefix'
UNION ALL
SELECT 'customers' AS table_name, 'customer_city' AS column_name, CAST(4 AS INTEGER) AS column_position, CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' WHEN 'DOUBLE' THEN 'double' WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp' WHEN 'BIGINT' THEN 'bigint' ELSE lower(data_type) END AS data_type, true AS nullable FROM information_schema.columns WHERE table_name = 'customers' AND column_name = 'customer_city'
UNION ALL
SELECT 'customers' AS table_name, 'customer_state' AS column_name, CAST(5 AS INTEGER) AS column_position, CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' WHEN 'DOUBLE' THEN 'double' WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp' WHEN 'BIGINT' THEN 'bigint' ELSE lower(data_type) END AS data_type, true AS nullable FROM information_schema.columns WHERE table_name = 'customers' AND column_name = 'customer_state'
UNION ALL
SELECT 'order_headers' AS table_name, 'order_id' AS column_name, CAST(1 AS INTEGER) AS column_position, CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' WHEN 'DOUBLE' THEN 'double' WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp' WHEN 'BIGINT' THEN 'bigint' ELSE lower(data_type) END AS data_type, true AS nullable FROM information_schema.columns WHERE table_name = 'order_headers' AND column_name = 'order_id'
UNION ALL
SELECT 'order_headers' AS table_name, 'customer_id' AS column_name, CAST(2 AS INTEGER) AS column_position, CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' WHEN 'DOUBLE' THEN 'double' WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp' WHEN 'BIGINT' THEN 'bigint' ELSE lower(data_type) END AS data_type, true AS nullable FROM information_schema.columns WHERE table_name = 'order_headers' AND column_name = 'customer_id'
UNION ALL
SELECT 'order_headers' AS table_name, 'order_status' AS column_name, CAST(3 AS INTEGER) AS column_position, CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' WHEN 'DOUBLE' THEN 'double' WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp' WHEN 'BIGINT' THEN 'bigint' ELSE lower(data_type) END AS data_type, true AS nullable FROM information_schema.columns WHERE table_name = 'order_headers' AND column_name = 'order_status'
UNION ALL
SELECT 'order_headers' AS table_name, 'order_purchase_timestamp' AS column_name, CAST(4 AS INTEGER) AS column_position, CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' WHEN 'DOUBLE' THEN 'double' WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp' WHEN 'BIGINT' THEN 'bigint' ELSE lower(data_type) END AS data_type, true AS nullable FROM information_schema.columns WHERE table_name = 'order_headers' AND column_name = 'order_purchase_timestamp'
UNION ALL
SELECT 'order_headers' AS table_name, 'order_approved_at' AS column_name, CAST(5 AS INTEGER) AS column_position, CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' WHEN 'DOUBLE' THEN 'double' WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp' WHEN 'BIGINT' THEN 'bigint' ELSE lower(data_type) END AS data_type, true AS nullable FROM information_schema.columns WHERE table_name = 'order_headers' AND column_name = 'order_approved_at'
UNION ALL
SELECT 'order_headers' AS table_name, 'order_delivered_carrier_date' AS column_name, CAST(6 AS INTEGER) AS column_position, CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' WHEN 'DOUBLE' THEN 'double' WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp' WHEN 'BIGINT' THEN 'bigint' ELSE lower(data_type) END AS data_type, true AS nullable FROM information_schema.columns WHERE table_name = 'order_headers' AND column_name = 'order_delivered_carrier_date'
UNION ALL
SELECT 'order_headers' AS table_name, 'order_delivered_customer_date' AS column_name, CAST(7 AS INTEGER) AS column_position, CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' WHEN 'DOUBLE' THEN 'double' WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp' WHEN 'BIGINT' THEN 'bigint' ELSE lower(data_type) END AS data_type, true AS nullable FROM information_schema.columns WHERE table_name = 'order_headers' AND column_name = 'order_delivered_customer_date'
UNION ALL
SELECT 'order_headers' AS table_name, 'order_estimated_delivery_date' AS column_name, CAST(8 AS INTEGER) AS column_position, CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' WHEN 'DOUBLE' THEN 'double' WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp' WHEN 'BIGINT' THEN 'bigint' ELSE lower(data_type) END AS data_type, true AS nullable FROM information_schema.columns WHERE table_name = 'order_headers' AND column_name = 'order_estimated_delivery_date'
UNION ALL
SELECT 'order_items' AS table_name, 'order_id' AS column_name, CAST(1 AS INTEGER) AS column_position, CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' WHEN 'DOUBLE' THEN 'double' WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp' WHEN 'BIGINT' THEN 'bigint' ELSE lower(data_type) END AS data_type, true AS nullable FROM information_schema.columns WHERE table_name = 'order_items' AND column_name = 'order_id'
UNION ALL
SELECT 'order_items' AS table_name, 'order_item_id' AS column_name, CAST(2 AS INTEGER) AS column_position, CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' WHEN 'DOUBLE' THEN 'double' WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp' WHEN 'BIGINT' THEN 'bigint' ELSE lower(data_type) END AS data_type, true AS nullable FROM information_schema.columns WHERE table_name = 'order_items' AND column_name = 'order_item_id'
UNION ALL
SELECT 'order_items' AS table_name, 'product_id' AS column_name, CAST(3 AS INTEGER) AS column_position, CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' WHEN 'DOUBLE' THEN 'double' WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp' WHEN 'BIGINT' THEN 'bigint' ELSE lower(data_type) END AS data_type, true AS nullable FROM information_schema.columns WHERE table_name = 'order_items' AND column_name = 'product_id'
UNION ALL
SELECT 'order_items' AS table_name, 'seller_id' AS column_name, CAST(4 AS INTEGER) AS column_position, CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' WHEN 'DOUBLE' THEN 'double' WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp' WHEN 'BIGINT' THEN 'bigint' ELSE lower(data_type) END AS data_type, true AS nullable FROM information_schema.columns WHERE table_name = 'order_items' AND column_name = 'seller_id'
UNION ALL
SELECT 'order_items' AS table_name, 'shipping_limit_date' AS column_name, CAST(5 AS INTEGER) AS column_position, CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' WHEN 'DOUBLE' THEN 'double' WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp' WHEN 'BIGINT' THEN 'bigint' ELSE lower(data_type) END AS data_type, true AS nullable FROM information_schema.columns WHERE table_name = 'order_items' AND column_name = 'shipping_limit_date'
UNION ALL
SELECT 'order_items' AS table_name, 'price' AS column_name, CAST(6 AS INTEGER) AS column_position, CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' WHEN 'DOUBLE' THEN 'double' WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp' WHEN 'BIGINT' THEN 'bigint' ELSE lower(data_type) END AS data_type, true AS nullable FROM information_schema.columns WHERE table_name = 'order_items' AND column_name = 'price'
UNION ALL
SELECT 'order_items' AS table_name, 'freight_value' AS column_name, CAST(7 AS INTEGER) AS column_position, CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' WHEN 'DOUBLE' THEN 'double' WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp' WHEN 'BIGINT' THEN 'bigint' ELSE lower(data_type) END AS data_type, true AS nullable FROM information_schema.columns WHERE table_name = 'order_items' AND column_name = 'freight_value'
UNION ALL
SELECT 'order_payments' AS table_name, 'order_id' AS column_name, CAST(1 AS INTEGER) AS column_position, CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' WHEN 'DOUBLE' THEN 'double' WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp' WHEN 'BIGINT' THEN 'bigint' ELSE lower(data_type) END AS data_type, true AS nullable FROM information_schema.columns WHERE table_name = 'order_payments' AND column_name = 'order_id'
UNION ALL
SELECT 'order_payments' AS table_name, 'payment_sequential' AS column_name, CAST(2 AS INTEGER) AS column_position, CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' WHEN 'DOUBLE' THEN 'double' WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp' WHEN 'BIGINT' THEN 'bigint' ELSE lower(data_type) END AS data_type, true AS nullable FROM information_schema.columns WHERE table_name = 'order_payments' AND column_name = 'payment_sequential'
UNION ALL
SELECT 'order_payments' AS table_name, 'payment_type' AS column_name, CAST(3 AS INTEGER) AS column_position, CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' WHEN 'DOUBLE' THEN 'double' WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp' WHEN 'BIGINT' THEN 'bigint' ELSE lower(data_type) END AS data_type, true AS nullable FROM information_schema.columns WHERE table_name = 'order_payments' AND column_name = 'payment_type'
UNION ALL
SELECT 'order_payments' AS table_name, 'payment_installments' AS column_name, CAST(4 AS INTEGER) AS column_position, CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' WHEN 'DOUBLE' THEN 'double' WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp' WHEN 'BIGINT' THEN 'bigint' ELSE lower(data_type) END AS data_type, true AS nullable FROM information_schema.columns WHERE table_name = 'order_payments' AND column_name = 'payment_installments'
UNION ALL
SELECT 'order_payments' AS table_name, 'payment_value' AS column_name, CAST(5 AS INTEGER) AS column_position, CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' WHEN 'DOUBLE' THEN 'double' WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp' WHEN 'BIGINT' THEN 'bigint' ELSE lower(data_type) END AS data_type, true AS nullable FROM information_schema.columns WHERE table_name = 'order_payments' AND column_name = 'payment_value'
UNION ALL
SELECT 'order_reviews' AS table_name, 'review_id' AS column_name, CAST(1 AS INTEGER) AS column_position, CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' WHEN 'DOUBLE' THEN 'double' WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp' WHEN 'BIGINT' THEN 'bigint' ELSE lower(data_type) END AS data_type, true AS nullable FROM information_schema.columns WHERE table_name = 'order_reviews' AND column_name = 'review_id'
UNION ALL
SELECT 'order_reviews' AS table_name, 'order_id' AS column_name, CAST(2 AS INTEGER) AS column_position, CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' WHEN 'DOUBLE' THEN 'double' WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp' WHEN 'BIGINT' THEN 'bigint' ELSE lower(data_type) END AS data_type, true AS nullable FROM information_schema.columns WHERE table_name = 'order_reviews' AND column_name = 'order_id'
UNION ALL
SELECT 'order_reviews' AS table_name, 'review_score' AS column_name, CAST(3 AS INTEGER) AS column_position, CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' WHEN 'DOUBLE' THEN 'double' WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp' WHEN 'BIGINT' THEN 'bigint' ELSE lower(data_type) END AS data_type, true AS nullable FROM information_schema.columns WHERE table_name = 'order_reviews' AND column_name = 'review_score'
UNION ALL
SELECT 'order_reviews' AS table_name, 'review_comment_title' AS column_name, CAST(4 AS INTEGER) AS column_position, CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' WHEN 'DOUBLE' THEN 'double' WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp' WHEN 'BIGINT' THEN 'bigint' ELSE lower(data_type) END AS data_type, true AS nullable FROM information_schema.columns WHERE table_name = 'order_reviews' AND column_name = 'review_comment_title'
UNION ALL
SELECT 'order_reviews' AS table_name, 'review_comment_message' AS column_name, CAST(5 AS INTEGER) AS column_position, CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' WHEN 'DOUBLE' THEN 'double' WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp' WHEN 'BIGINT' THEN 'bigint' ELSE lower(data_type) END AS data_type, true AS nullable FROM information_schema.columns WHERE table_name = 'order_reviews' AND column_name = 'review_comment_message'
UNION ALL
SELECT 'order_reviews' AS table_name, 'review_creation_date' AS column_name, CAST(6 AS INTEGER) AS column_position, CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' WHEN 'DOUBLE' THEN 'double' WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp' WHEN 'BIGINT' THEN 'bigint' ELSE lower(data_type) END AS data_type, true AS nullable FROM information_schema.columns WHERE table_name = 'order_reviews' AND column_name = 'review_creation_date'
UNION ALL
SELECT 'order_reviews' AS table_name, 'review_answer_timestamp' AS column_name, CAST(7 AS INTEGER) AS column_position, CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' WHEN 'DOUBLE' THEN 'double' WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp' WHEN 'BIGINT' THEN 'bigint' ELSE lower(data_type) END AS data_type, true AS nullable FROM information_schema.columns WHERE table_name = 'order_reviews' AND column_name = 'review_answer_timestamp'
UNION ALL
SELECT 'products' AS table_name, 'product_id' AS column_name, CAST(1 AS INTEGER) AS column_position, CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' WHEN 'DOUBLE' THEN 'double' WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp' WHEN 'BIGINT' THEN 'bigint' ELSE lower(data_type) END AS data_type, true AS nullable FROM information_schema.columns WHERE table_name = 'products' AND column_name = 'product_id'
UNION ALL
SELECT 'products' AS table_name, 'product_category_name' AS column_name, CAST(2 AS INTEGER) AS column_position, CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' WHEN 'DOUBLE' THEN 'double' WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp' WHEN 'BIGINT' THEN 'bigint' ELSE lower(data_type) END AS data_type, true AS nullable FROM information_schema.columns WHERE table_name = 'products' AND column_name = 'product_category_name'
UNION ALL
SELECT 'products' AS table_name, 'product_name_lenght' AS column_name, CAST(3 AS INTEGER) AS column_position, CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' WHEN 'DOUBLE' THEN 'double' WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp' WHEN 'BIGINT' THEN 'bigint' ELSE lower(data_type) END AS data_type, true AS nullable FROM information_schema.columns WHERE table_name = 'products' AND column_name = 'product_name_lenght'
UNION ALL
SELECT 'products' AS table_name, 'product_description_lenght' AS column_name, CAST(4 AS INTEGER) AS column_position, CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' WHEN 'DOUBLE' THEN 'double' WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp' WHEN 'BIGINT' THEN 'bigint' ELSE lower(data_type) END AS data_type, true AS nullable FROM information_schema.columns WHERE table_name = 'products' AND column_name = 'product_description_lenght'
UNION ALL
SELECT 'products' AS table_name, 'product_photos_qty' AS column_name, CAST(5 AS INTEGER) AS column_position, CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' WHEN 'DOUBLE' THEN 'double' WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp' WHEN 'BIGINT' THEN 'bigint' ELSE lower(data_type) END AS data_type, true AS nullable FROM information_schema.columns WHERE table_name = 'products' AND column_name = 'product_photos_qty'
UNION ALL
SELECT 'products' AS table_name, 'product_weight_g' AS column_name, CAST(6 AS INTEGER) AS column_position, CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' WHEN 'DOUBLE' THEN 'double' WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp' WHEN 'BIGINT' THEN 'bigint' ELSE lower(data_type) END AS data_type, true AS nullable FROM information_schema.columns WHERE table_name = 'products' AND column_name = 'product_weight_g'
UNION ALL
SELECT 'products' AS table_name, 'product_length_cm' AS column_name, CAST(7 AS INTEGER) AS column_position, CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' WHEN 'DOUBLE' THEN 'double' WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp' WHEN 'BIGINT' THEN 'bigint' ELSE lower(data_type) END AS data_type, true AS nullable FROM information_schema.columns WHERE table_name = 'products' AND column_name = 'product_length_cm'
UNION ALL
SELECT 'products' AS table_name, 'product_height_cm' AS column_name, CAST(8 AS INTEGER) AS column_position, CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' WHEN 'DOUBLE' THEN 'double' WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp' WHEN 'BIGINT' THEN 'bigint' ELSE lower(data_type) END AS data_type, true AS nullable FROM information_schema.columns WHERE table_name = 'products' AND column_name = 'product_height_cm'
UNION ALL
SELECT 'products' AS table_name, 'product_width_cm' AS column_name, CAST(9 AS INTEGER) AS column_position, CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' WHEN 'DOUBLE' THEN 'double' WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp' WHEN 'BIGINT' THEN 'bigint' ELSE lower(data_type) END AS data_type, true AS nullable FROM information_schema.columns WHERE table_name = 'products' AND column_name = 'product_width_cm'
UNION ALL
SELECT 'sellers' AS table_name, 'seller_id' AS column_name, CAST(1 AS INTEGER) AS column_position, CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' WHEN 'DOUBLE' THEN 'double' WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp' WHEN 'BIGINT' THEN 'bigint' ELSE lower(data_type) END AS data_type, true AS nullable FROM information_schema.columns WHERE table_name = 'sellers' AND column_name = 'seller_id'
UNION ALL
SELECT 'sellers' AS table_name, 'seller_zip_code_prefix' AS column_name, CAST(2 AS INTEGER) AS column_position, CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' WHEN 'DOUBLE' THEN 'double' WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp' WHEN 'BIGINT' THEN 'bigint' ELSE lower(data_type) END AS data_type, true AS nullable FROM information_schema.columns WHERE table_name = 'sellers' AND column_name = 'seller_zip_code_prefix'
UNION ALL
SELECT 'sellers' AS table_name, 'seller_city' AS column_name, CAST(3 AS INTEGER) AS column_position, CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' WHEN 'DOUBLE' THEN 'double' WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp' WHEN 'BIGINT' THEN 'bigint' ELSE lower(data_type) END AS data_type, true AS nullable FROM information_schema.columns WHERE table_name = 'sellers' AND column_name = 'seller_city'
UNION ALL
SELECT 'sellers' AS table_name, 'seller_state' AS column_name, CAST(4 AS INTEGER) AS column_position, CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' WHEN 'DOUBLE' THEN 'double' WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp' WHEN 'BIGINT' THEN 'bigint' ELSE lower(data_type) END AS data_type, true AS nullable FROM information_schema.columns WHERE table_name = 'sellers' AND column_name = 'seller_state'
UNION ALL
SELECT 'category_translation' AS table_name, 'product_category_name' AS column_name, CAST(1 AS INTEGER) AS column_position, CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' WHEN 'DOUBLE' THEN 'double' WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp' WHEN 'BIGINT' THEN 'bigint' ELSE lower(data_type) END AS data_type, true AS nullable FROM information_schema.columns WHERE table_name = 'category_translation' AND column_name = 'product_category_name'
UNION ALL
SELECT 'category_translation' AS table_name, 'product_category_name_english' AS column_name, CAST(2 AS INTEGER) AS column_position, CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' WHEN 'DOUBLE' THEN 'double' WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp' WHEN 'BIGINT' THEN 'bigint' ELSE lower(data_type) END AS data_type, true AS nullable FROM information_schema.columns WHERE table_name = 'category_translation' AND column_name = 'product_category_name_english'
UNION ALL
SELECT 'geolocation' AS table_name, 'geolocation_zip_code_prefix' AS column_name, CAST(1 AS INTEGER) AS column_position, CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' WHEN 'DOUBLE' THEN 'double' WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp' WHEN 'BIGINT' THEN 'bigint' ELSE lower(data_type) END AS data_type, true AS nullable FROM information_schema.columns WHERE table_name = 'geolocation' AND column_name = 'geolocation_zip_code_prefix'
UNION ALL
SELECT 'geolocation' AS table_name, 'geolocation_lat' AS column_name, CAST(2 AS INTEGER) AS column_position, CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' WHEN 'DOUBLE' THEN 'double' WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp' WHEN 'BIGINT' THEN 'bigint' ELSE lower(data_type) END AS data_type, true AS nullable FROM information_schema.columns WHERE table_name = 'geolocation' AND column_name = 'geolocation_lat'
UNION ALL
SELECT 'geolocation' AS table_name, 'geolocation_lng' AS column_name, CAST(3 AS INTEGER) AS column_position, CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' WHEN 'DOUBLE' THEN 'double' WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp' WHEN 'BIGINT' THEN 'bigint' ELSE lower(data_type) END AS data_type, true AS nullable FROM information_schema.columns WHERE table_name = 'geolocation' AND column_name = 'geolocation_lng'
UNION ALL
SELECT 'geolocation' AS table_name, 'geolocation_city' AS column_name, CAST(4 AS INTEGER) AS column_position, CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' WHEN 'DOUBLE' THEN 'double' WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp' WHEN 'BIGINT' THEN 'bigint' ELSE lower(data_type) END AS data_type, true AS nullable FROM information_schema.columns WHERE table_name = 'geolocation' AND column_name = 'geolocation_city'
UNION ALL
SELECT 'geolocation' AS table_name, 'geolocation_state' AS column_name, CAST(5 AS INTEGER) AS column_position, CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' WHEN 'DOUBLE' THEN 'double' WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp' WHEN 'BIGINT' THEN 'bigint' ELSE lower(data_type) END AS data_type, true AS nullable FROM information_schema.columns WHERE table_name = 'geolocation' AND column_name = 'geolocation_state'
