-- Declared type, NULL count, rows and distinct rows of every batch table column.
SELECT 'customers' AS table_name, 'customer_id' AS column_name, 'string' AS data_type, CAST((SELECT count(*) FILTER (WHERE "customer_id" IS NULL) FROM customers) AS BIGINT) AS null_count, CAST((SELECT count(*) FROM customers) AS BIGINT) AS table_rows, CAST((SELECT count(*) FROM (SELECT DISTINCT "customer_id", "customer_unique_id", "customer_zip_code_prefix", "customer_city", "customer_state" FROM customers)) AS BIGINT) AS table_distinct_rows
UNION ALL
SELECT 'customers' AS table_name, 'customer_unique_id' AS column_name, 'string' AS data_type, CAST((SELECT count(*) FILTER (WHERE "customer_unique_id" IS NULL) FROM customers) AS BIGINT) AS null_count, CAST((SELECT count(*) FROM customers) AS BIGINT) AS table_rows, CAST((SELECT count(*) FROM (SELECT DISTINCT "customer_id", "customer_unique_id", "customer_zip_code_prefix", "customer_city", "customer_state" FROM customers)) AS BIGINT) AS table_distinct_rows
UNION ALL
SELECT 'customers' AS table_name, 'customer_zip_code_prefix' AS column_name, 'int' AS data_type, CAST((SELECT count(*) FILTER (WHERE "customer_zip_code_prefix" IS NULL) FROM customers) AS BIGINT) AS null_count, CAST((SELECT count(*) FROM customers) AS BIGINT) AS table_rows, CAST((SELECT count(*) FROM (SELECT DISTINCT "customer_id", "customer_unique_id", "customer_zip_code_prefix", "customer_city", "customer_state" FROM customers)) AS BIGINT) AS table_distinct_rows
UNION ALL
SELECT 'customers' AS table_name, 'customer_city' AS column_name, 'string' AS data_type, CAST((SELECT count(*) FILTER (WHERE "customer_city" IS NULL) FROM customers) AS BIGINT) AS null_count, CAST((SELECT count(*) FROM customers) AS BIGINT) AS table_rows, CAST((SELECT count(*) FROM (SELECT DISTINCT "customer_id", "customer_unique_id", "customer_zip_code_prefix", "customer_city", "customer_state" FROM customers)) AS BIGINT) AS table_distinct_rows
UNION ALL
SELECT 'customers' AS table_name, 'customer_state' AS column_name, 'string' AS data_type, CAST((SELECT count(*) FILTER (WHERE "customer_state" IS NULL) FROM customers) AS BIGINT) AS null_count, CAST((SELECT count(*) FROM customers) AS BIGINT) AS table_rows, CAST((SELECT count(*) FROM (SELECT DISTINCT "customer_id", "customer_unique_id", "customer_zip_code_prefix", "customer_city", "customer_state" FROM customers)) AS BIGINT) AS table_distinct_rows
UNION ALL
SELECT 'order_headers' AS table_name, 'order_id' AS column_name, 'string' AS data_type, CAST((SELECT count(*) FILTER (WHERE "order_id" IS NULL) FROM order_headers) AS BIGINT) AS null_count, CAST((SELECT count(*) FROM order_headers) AS BIGINT) AS table_rows, CAST((SELECT count(*) FROM (SELECT DISTINCT "order_id", "customer_id", "order_status", "order_purchase_timestamp", "order_approved_at", "order_delivered_carrier_date", "order_delivered_customer_date", "order_estimated_delivery_date" FROM order_headers)) AS BIGINT) AS table_distinct_rows
UNION ALL
SELECT 'order_headers' AS table_name, 'customer_id' AS column_name, 'string' AS data_type, CAST((SELECT count(*) FILTER (WHERE "customer_id" IS NULL) FROM order_headers) AS BIGINT) AS null_count, CAST((SELECT count(*) FROM order_headers) AS BIGINT) AS table_rows, CAST((SELECT count(*) FROM (SELECT DISTINCT "order_id", "customer_id", "order_status", "order_purchase_timestamp", "order_approved_at", "order_delivered_carrier_date", "order_delivered_customer_date", "order_estimated_delivery_date" FROM order_headers)) AS BIGINT) AS table_distinct_rows
UNION ALL
SELECT 'order_headers' AS table_name, 'order_status' AS column_name, 'string' AS data_type, CAST((SELECT count(*) FILTER (WHERE "order_status" IS NULL) FROM order_headers) AS BIGINT) AS null_count, CAST((SELECT count(*) FROM order_headers) AS BIGINT) AS table_rows, CAST((SELECT count(*) FROM (SELECT DISTINCT "order_id", "customer_id", "order_status", "order_purchase_timestamp", "order_approved_at", "order_delivered_carrier_date", "order_delivered_customer_date", "order_estimated_delivery_date" FROM order_headers)) AS BIGINT) AS table_distinct_rows
UNION ALL
SELECT 'order_headers' AS table_name, 'order_purchase_timestamp' AS column_name, 'timestamp' AS data_type, CAST((SELECT count(*) FILTER (WHERE "order_purchase_timestamp" IS NULL) FROM order_headers) AS BIGINT) AS null_count, CAST((SELECT count(*) FROM order_headers) AS BIGINT) AS table_rows, CAST((SELECT count(*) FROM (SELECT DISTINCT "order_id", "customer_id", "order_status", "order_purchase_timestamp", "order_approved_at", "order_delivered_carrier_date", "order_delivered_customer_date", "order_estimated_delivery_date" FROM order_headers)) AS BIGINT) AS table_distinct_rows
UNION ALL
SELECT 'order_headers' AS table_name, 'order_approved_at' AS column_name, 'timestamp' AS data_type, CAST((SELECT count(*) FILTER (WHERE "order_approved_at" IS NULL) FROM order_headers) AS BIGINT) AS null_count, CAST((SELECT count(*) FROM order_headers) AS BIGINT) AS table_rows, CAST((SELECT count(*) FROM (SELECT DISTINCT "order_id", "customer_id", "order_status", "order_purchase_timestamp", "order_approved_at", "order_delivered_carrier_date", "order_delivered_customer_date", "order_estimated_delivery_date" FROM order_headers)) AS BIGINT) AS table_distinct_rows
UNION ALL
SELECT 'order_headers' AS table_name, 'order_delivered_carrier_date' AS column_name, 'timestamp' AS data_type, CAST((SELECT count(*) FILTER (WHERE "order_delivered_carrier_date" IS NULL) FROM order_headers) AS BIGINT) AS null_count, CAST((SELECT count(*) FROM order_headers) AS BIGINT) AS table_rows, CAST((SELECT count(*) FROM (SELECT DISTINCT "order_id", "customer_id", "order_status", "order_purchase_timestamp", "order_approved_at", "order_delivered_carrier_date", "order_delivered_customer_date", "order_estimated_delivery_date" FROM order_headers)) AS BIGINT) AS table_distinct_rows
UNION ALL
SELECT 'order_headers' AS table_name, 'order_delivered_customer_date' AS column_name, 'timestamp' AS data_type, CAST((SELECT count(*) FILTER (WHERE "order_delivered_customer_date" IS NULL) FROM order_headers) AS BIGINT) AS null_count, CAST((SELECT count(*) FROM order_headers) AS BIGINT) AS table_rows, CAST((SELECT count(*) FROM (SELECT DISTINCT "order_id", "customer_id", "order_status", "order_purchase_timestamp", "order_approved_at", "order_delivered_carrier_date", "order_delivered_customer_date", "order_estimated_delivery_date" FROM order_headers)) AS BIGINT) AS table_distinct_rows
UNION ALL
SELECT 'order_headers' AS table_name, 'order_estimated_delivery_date' AS column_name, 'timestamp' AS data_type, CAST((SELECT count(*) FILTER (WHERE "order_estimated_delivery_date" IS NULL) FROM order_headers) AS BIGINT) AS null_count, CAST((SELECT count(*) FROM order_headers) AS BIGINT) AS table_rows, CAST((SELECT count(*) FROM (SELECT DISTINCT "order_id", "customer_id", "order_status", "order_purchase_timestamp", "order_approved_at", "order_delivered_carrier_date", "order_delivered_customer_date", "order_estimated_delivery_date" FROM order_headers)) AS BIGINT) AS table_distinct_rows
UNION ALL
SELECT 'order_items' AS table_name, 'order_id' AS column_name, 'string' AS data_type, CAST((SELECT count(*) FILTER (WHERE "order_id" IS NULL) FROM order_items) AS BIGINT) AS null_count, CAST((SELECT count(*) FROM order_items) AS BIGINT) AS table_rows, CAST((SELECT count(*) FROM (SELECT DISTINCT "order_id", "order_item_id", "product_id", "seller_id", "shipping_limit_date", "price", "freight_value" FROM order_items)) AS BIGINT) AS table_distinct_rows
UNION ALL
SELECT 'order_items' AS table_name, 'order_item_id' AS column_name, 'int' AS data_type, CAST((SELECT count(*) FILTER (WHERE "order_item_id" IS NULL) FROM order_items) AS BIGINT) AS null_count, CAST((SELECT count(*) FROM order_items) AS BIGINT) AS table_rows, CAST((SELECT count(*) FROM (SELECT DISTINCT "order_id", "order_item_id", "product_id", "seller_id", "shipping_limit_date", "price", "freight_value" FROM order_items)) AS BIGINT) AS table_distinct_rows
UNION ALL
SELECT 'order_items' AS table_name, 'product_id' AS column_name, 'string' AS data_type, CAST((SELECT count(*) FILTER (WHERE "product_id" IS NULL) FROM order_items) AS BIGINT) AS null_count, CAST((SELECT count(*) FROM order_items) AS BIGINT) AS table_rows, CAST((SELECT count(*) FROM (SELECT DISTINCT "order_id", "order_item_id", "product_id", "seller_id", "shipping_limit_date", "price", "freight_value" FROM order_items)) AS BIGINT) AS table_distinct_rows
UNION ALL
SELECT 'order_items' AS table_name, 'seller_id' AS column_name, 'string' AS data_type, CAST((SELECT count(*) FILTER (WHERE "seller_id" IS NULL) FROM order_items) AS BIGINT) AS null_count, CAST((SELECT count(*) FROM order_items) AS BIGINT) AS table_rows, CAST((SELECT count(*) FROM (SELECT DISTINCT "order_id", "order_item_id", "product_id", "seller_id", "shipping_limit_date", "price", "freight_value" FROM order_items)) AS BIGINT) AS table_distinct_rows
UNION ALL
SELECT 'order_items' AS table_name, 'shipping_limit_date' AS column_name, 'timestamp' AS data_type, CAST((SELECT count(*) FILTER (WHERE "shipping_limit_date" IS NULL) FROM order_items) AS BIGINT) AS null_count, CAST((SELECT count(*) FROM order_items) AS BIGINT) AS table_rows, CAST((SELECT count(*) FROM (SELECT DISTINCT "order_id", "order_item_id", "product_id", "seller_id", "shipping_limit_date", "price", "freight_value" FROM order_items)) AS BIGINT) AS table_distinct_rows
UNION ALL
SELECT 'order_items' AS table_name, 'price' AS column_name, 'double' AS data_type, CAST((SELECT count(*) FILTER (WHERE "price" IS NULL) FROM order_items) AS BIGINT) AS null_count, CAST((SELECT count(*) FROM order_items) AS BIGINT) AS table_rows, CAST((SELECT count(*) FROM (SELECT DISTINCT "order_id", "order_item_id", "product_id", "seller_id", "shipping_limit_date", "price", "freight_value" FROM order_items)) AS BIGINT) AS table_distinct_rows
UNION ALL
SELECT 'order_items' AS table_name, 'freight_value' AS column_name, 'double' AS data_type, CAST((SELECT count(*) FILTER (WHERE "freight_value" IS NULL) FROM order_items) AS BIGINT) AS null_count, CAST((SELECT count(*) FROM order_items) AS BIGINT) AS table_rows, CAST((SELECT count(*) FROM (SELECT DISTINCT "order_id", "order_item_id", "product_id", "seller_id", "shipping_limit_date", "price", "freight_value" FROM order_items)) AS BIGINT) AS table_distinct_rows
UNION ALL
SELECT 'order_payments' AS table_name, 'order_id' AS column_name, 'string' AS data_type, CAST((SELECT count(*) FILTER (WHERE "order_id" IS NULL) FROM order_payments) AS BIGINT) AS null_count, CAST((SELECT count(*) FROM order_payments) AS BIGINT) AS table_rows, CAST((SELECT count(*) FROM (SELECT DISTINCT "order_id", "payment_sequential", "payment_type", "payment_installments", "payment_value" FROM order_payments)) AS BIGINT) AS table_distinct_rows
UNION ALL
SELECT 'order_payments' AS table_name, 'payment_sequential' AS column_name, 'int' AS data_type, CAST((SELECT count(*) FILTER (WHERE "payment_sequential" IS NULL) FROM order_payments) AS BIGINT) AS null_count, CAST((SELECT count(*) FROM order_payments) AS BIGINT) AS table_rows, CAST((SELECT count(*) FROM (SELECT DISTINCT "order_id", "payment_sequential", "payment_type", "payment_installments", "payment_value" FROM order_payments)) AS BIGINT) AS table_distinct_rows
UNION ALL
SELECT 'order_payments' AS table_name, 'payment_type' AS column_name, 'string' AS data_type, CAST((SELECT count(*) FILTER (WHERE "payment_type" IS NULL) FROM order_payments) AS BIGINT) AS null_count, CAST((SELECT count(*) FROM order_payments) AS BIGINT) AS table_rows, CAST((SELECT count(*) FROM (SELECT DISTINCT "order_id", "payment_sequential", "payment_type", "payment_installments", "payment_value" FROM order_payments)) AS BIGINT) AS table_distinct_rows
UNION ALL
SELECT 'order_payments' AS table_name, 'payment_installments' AS column_name, 'int' AS data_type, CAST((SELECT count(*) FILTER (WHERE "payment_installments" IS NULL) FROM order_payments) AS BIGINT) AS null_count, CAST((SELECT count(*) FROM order_payments) AS BIGINT) AS table_rows, CAST((SELECT count(*) FROM (SELECT DISTINCT "order_id", "payment_sequential", "payment_type", "payment_installments", "payment_value" FROM order_payments)) AS BIGINT) AS table_distinct_rows
UNION ALL
SELECT 'order_payments' AS table_name, 'payment_value' AS column_name, 'double' AS data_type, CAST((SELECT count(*) FILTER (WHERE "payment_value" IS NULL) FROM order_payments) AS BIGINT) AS null_count, CAST((SELECT count(*) FROM order_payments) AS BIGINT) AS table_rows, CAST((SELECT count(*) FROM (SELECT DISTINCT "order_id", "payment_sequential", "payment_type", "payment_installments", "payment_value" FROM order_payments)) AS BIGINT) AS table_distinct_rows
UNION ALL
SELECT 'order_reviews' AS table_name, 'review_id' AS column_name, 'string' AS data_type, CAST((SELECT count(*) FILTER (WHERE "review_id" IS NULL) FROM order_reviews) AS BIGINT) AS null_count, CAST((SELECT count(*) FROM order_reviews) AS BIGINT) AS table_rows, CAST((SELECT count(*) FROM (SELECT DISTINCT "review_id", "order_id", "review_score", "review_comment_title", "review_comment_message", "review_creation_date", "review_answer_timestamp" FROM order_reviews)) AS BIGINT) AS table_distinct_rows
UNION ALL
SELECT 'order_reviews' AS table_name, 'order_id' AS column_name, 'string' AS data_type, CAST((SELECT count(*) FILTER (WHERE "order_id" IS NULL) FROM order_reviews) AS BIGINT) AS null_count, CAST((SELECT count(*) FROM order_reviews) AS BIGINT) AS table_rows, CAST((SELECT count(*) FROM (SELECT DISTINCT "review_id", "order_id", "review_score", "review_comment_title", "review_comment_message", "review_creation_date", "review_answer_timestamp" FROM order_reviews)) AS BIGINT) AS table_distinct_rows
UNION ALL
SELECT 'order_reviews' AS table_name, 'review_score' AS column_name, 'string' AS data_type, CAST((SELECT count(*) FILTER (WHERE "review_score" IS NULL) FROM order_reviews) AS BIGINT) AS null_count, CAST((SELECT count(*) FROM order_reviews) AS BIGINT) AS table_rows, CAST((SELECT count(*) FROM (SELECT DISTINCT "review_id", "order_id", "review_score", "review_comment_title", "review_comment_message", "review_creation_date", "review_answer_timestamp" FROM order_reviews)) AS BIGINT) AS table_distinct_rows
UNION ALL
SELECT 'order_reviews' AS table_name, 'review_comment_title' AS column_name, 'string' AS data_type, CAST((SELECT count(*) FILTER (WHERE "review_comment_title" IS NULL) FROM order_reviews) AS BIGINT) AS null_count, CAST((SELECT count(*) FROM order_reviews) AS BIGINT) AS table_rows, CAST((SELECT count(*) FROM (SELECT DISTINCT "review_id", "order_id", "review_score", "review_comment_title", "review_comment_message", "review_creation_date", "review_answer_timestamp" FROM order_reviews)) AS BIGINT) AS table_distinct_rows
UNION ALL
SELECT 'order_reviews' AS table_name, 'review_comment_message' AS column_name, 'string' AS data_type, CAST((SELECT count(*) FILTER (WHERE "review_comment_message" IS NULL) FROM order_reviews) AS BIGINT) AS null_count, CAST((SELECT count(*) FROM order_reviews) AS BIGINT) AS table_rows, CAST((SELECT count(*) FROM (SELECT DISTINCT "review_id", "order_id", "review_score", "review_comment_title", "review_comment_message", "review_creation_date", "review_answer_timestamp" FROM order_reviews)) AS BIGINT) AS table_distinct_rows
UNION ALL
SELECT 'order_reviews' AS table_name, 'review_creation_date' AS column_name, 'string' AS data_type, CAST((SELECT count(*) FILTER (WHERE "review_creation_date" IS NULL) FROM order_reviews) AS BIGINT) AS null_count, CAST((SELECT count(*) FROM order_reviews) AS BIGINT) AS table_rows, CAST((SELECT count(*) FROM (SELECT DISTINCT "review_id", "order_id", "review_score", "review_comment_title", "review_comment_message", "review_creation_date", "review_answer_timestamp" FROM order_reviews)) AS BIGINT) AS table_distinct_rows
UNION ALL
SELECT 'order_reviews' AS table_name, 'review_answer_timestamp' AS column_name, 'string' AS data_type, CAST((SELECT count(*) FILTER (WHERE "review_answer_timestamp" IS NULL) FROM order_reviews) AS BIGINT) AS null_count, CAST((SELECT count(*) FROM order_reviews) AS BIGINT) AS table_rows, CAST((SELECT count(*) FROM (SELECT DISTINCT "review_id", "order_id", "review_score", "review_comment_title", "review_comment_message", "review_creation_date", "review_answer_timestamp" FROM order_reviews)) AS BIGINT) AS table_distinct_rows
UNION ALL
SELECT 'products' AS table_name, 'product_id' AS column_name, 'string' AS data_type, CAST((SELECT count(*) FILTER (WHERE "product_id" IS NULL) FROM products) AS BIGINT) AS null_count, CAST((SELECT count(*) FROM products) AS BIGINT) AS table_rows, CAST((SELECT count(*) FROM (SELECT DISTINCT "product_id", "product_category_name", "product_name_lenght", "product_description_lenght", "product_photos_qty", "product_weight_g", "product_length_cm", "product_height_cm", "product_width_cm" FROM products)) AS BIGINT) AS table_distinct_rows
UNION ALL
SELECT 'products' AS table_name, 'product_category_name' AS column_name, 'string' AS data_type, CAST((SELECT count(*) FILTER (WHERE "product_category_name" IS NULL) FROM products) AS BIGINT) AS null_count, CAST((SELECT count(*) FROM products) AS BIGINT) AS table_rows, CAST((SELECT count(*) FROM (SELECT DISTINCT "product_id", "product_category_name", "product_name_lenght", "product_description_lenght", "product_photos_qty", "product_weight_g", "product_length_cm", "product_height_cm", "product_width_cm" FROM products)) AS BIGINT) AS table_distinct_rows
UNION ALL
SELECT 'products' AS table_name, 'product_name_lenght' AS column_name, 'double' AS data_type, CAST((SELECT count(*) FILTER (WHERE "product_name_lenght" IS NULL) FROM products) AS BIGINT) AS null_count, CAST((SELECT count(*) FROM products) AS BIGINT) AS table_rows, CAST((SELECT count(*) FROM (SELECT DISTINCT "product_id", "product_category_name", "product_name_lenght", "product_description_lenght", "product_photos_qty", "product_weight_g", "product_length_cm", "product_height_cm", "product_width_cm" FROM products)) AS BIGINT) AS table_distinct_rows
UNION ALL
SELECT 'products' AS table_name, 'product_description_lenght' AS column_name, 'double' AS data_type, CAST((SELECT count(*) FILTER (WHERE "product_description_lenght" IS NULL) FROM products) AS BIGINT) AS null_count, CAST((SELECT count(*) FROM products) AS BIGINT) AS table_rows, CAST((SELECT count(*) FROM (SELECT DISTINCT "product_id", "product_category_name", "product_name_lenght", "product_description_lenght", "product_photos_qty", "product_weight_g", "product_length_cm", "product_height_cm", "product_width_cm" FROM products)) AS BIGINT) AS table_distinct_rows
UNION ALL
SELECT 'products' AS table_name, 'product_photos_qty' AS column_name, 'double' AS data_type, CAST((SELECT count(*) FILTER (WHERE "product_photos_qty" IS NULL) FROM products) AS BIGINT) AS null_count, CAST((SELECT count(*) FROM products) AS BIGINT) AS table_rows, CAST((SELECT count(*) FROM (SELECT DISTINCT "product_id", "product_category_name", "product_name_lenght", "product_description_lenght", "product_photos_qty", "product_weight_g", "product_length_cm", "product_height_cm", "product_width_cm" FROM products)) AS BIGINT) AS table_distinct_rows
UNION ALL
SELECT 'products' AS table_name, 'product_weight_g' AS column_name, 'double' AS data_type, CAST((SELECT count(*) FILTER (WHERE "product_weight_g" IS NULL) FROM products) AS BIGINT) AS null_count, CAST((SELECT count(*) FROM products) AS BIGINT) AS table_rows, CAST((SELECT count(*) FROM (SELECT DISTINCT "product_id", "product_category_name", "product_name_lenght", "product_description_lenght", "product_photos_qty", "product_weight_g", "product_length_cm", "product_height_cm", "product_width_cm" FROM products)) AS BIGINT) AS table_distinct_rows
UNION ALL
SELECT 'products' AS table_name, 'product_length_cm' AS column_name, 'double' AS data_type, CAST((SELECT count(*) FILTER (WHERE "product_length_cm" IS NULL) FROM products) AS BIGINT) AS null_count, CAST((SELECT count(*) FROM products) AS BIGINT) AS table_rows, CAST((SELECT count(*) FROM (SELECT DISTINCT "product_id", "product_category_name", "product_name_lenght", "product_description_lenght", "product_photos_qty", "product_weight_g", "product_length_cm", "product_height_cm", "product_width_cm" FROM products)) AS BIGINT) AS table_distinct_rows
UNION ALL
SELECT 'products' AS table_name, 'product_height_cm' AS column_name, 'double' AS data_type, CAST((SELECT count(*) FILTER (WHERE "product_height_cm" IS NULL) FROM products) AS BIGINT) AS null_count, CAST((SELECT count(*) FROM products) AS BIGINT) AS table_rows, CAST((SELECT count(*) FROM (SELECT DISTINCT "product_id", "product_category_name", "product_name_lenght", "product_description_lenght", "product_photos_qty", "product_weight_g", "product_length_cm", "product_height_cm", "product_width_cm" FROM products)) AS BIGINT) AS table_distinct_rows
UNION ALL
SELECT 'products' AS table_name, 'product_width_cm' AS column_name, 'double' AS data_type, CAST((SELECT count(*) FILTER (WHERE "product_width_cm" IS NULL) FROM products) AS BIGINT) AS null_count, CAST((SELECT count(*) FROM products) AS BIGINT) AS table_rows, CAST((SELECT count(*) FROM (SELECT DISTINCT "product_id", "product_category_name", "product_name_lenght", "product_description_lenght", "product_photos_qty", "product_weight_g", "product_length_cm", "product_height_cm", "product_width_cm" FROM products)) AS BIGINT) AS table_distinct_rows
UNION ALL
SELECT 'sellers' AS table_name, 'seller_id' AS column_name, 'string' AS data_type, CAST((SELECT count(*) FILTER (WHERE "seller_id" IS NULL) FROM sellers) AS BIGINT) AS null_count, CAST((SELECT count(*) FROM sellers) AS BIGINT) AS table_rows, CAST((SELECT count(*) FROM (SELECT DISTINCT "seller_id", "seller_zip_code_prefix", "seller_city", "seller_state" FROM sellers)) AS BIGINT) AS table_distinct_rows
UNION ALL
SELECT 'sellers' AS table_name, 'seller_zip_code_prefix' AS column_name, 'int' AS data_type, CAST((SELECT count(*) FILTER (WHERE "seller_zip_code_prefix" IS NULL) FROM sellers) AS BIGINT) AS null_count, CAST((SELECT count(*) FROM sellers) AS BIGINT) AS table_rows, CAST((SELECT count(*) FROM (SELECT DISTINCT "seller_id", "seller_zip_code_prefix", "seller_city", "seller_state" FROM sellers)) AS BIGINT) AS table_distinct_rows
UNION ALL
SELECT 'sellers' AS table_name, 'seller_city' AS column_name, 'string' AS data_type, CAST((SELECT count(*) FILTER (WHERE "seller_city" IS NULL) FROM sellers) AS BIGINT) AS null_count, CAST((SELECT count(*) FROM sellers) AS BIGINT) AS table_rows, CAST((SELECT count(*) FROM (SELECT DISTINCT "seller_id", "seller_zip_code_prefix", "seller_city", "seller_state" FROM sellers)) AS BIGINT) AS table_distinct_rows
UNION ALL
SELECT 'sellers' AS table_name, 'seller_state' AS column_name, 'string' AS data_type, CAST((SELECT count(*) FILTER (WHERE "seller_state" IS NULL) FROM sellers) AS BIGINT) AS null_count, CAST((SELECT count(*) FROM sellers) AS BIGINT) AS table_rows, CAST((SELECT count(*) FROM (SELECT DISTINCT "seller_id", "seller_zip_code_prefix", "seller_city", "seller_state" FROM sellers)) AS BIGINT) AS table_distinct_rows
UNION ALL
SELECT 'category_translation' AS table_name, 'product_category_name' AS column_name, 'string' AS data_type, CAST((SELECT count(*) FILTER (WHERE "product_category_name" IS NULL) FROM category_translation) AS BIGINT) AS null_count, CAST((SELECT count(*) FROM category_translation) AS BIGINT) AS table_rows, CAST((SELECT count(*) FROM (SELECT DISTINCT "product_category_name", "product_category_name_english" FROM category_translation)) AS BIGINT) AS table_distinct_rows
UNION ALL
SELECT 'category_translation' AS table_name, 'product_category_name_english' AS column_name, 'string' AS data_type, CAST((SELECT count(*) FILTER (WHERE "product_category_name_english" IS NULL) FROM category_translation) AS BIGINT) AS null_count, CAST((SELECT count(*) FROM category_translation) AS BIGINT) AS table_rows, CAST((SELECT count(*) FROM (SELECT DISTINCT "product_category_name", "product_category_name_english" FROM category_translation)) AS BIGINT) AS table_distinct_rows
UNION ALL
SELECT 'geolocation' AS table_name, 'geolocation_zip_code_prefix' AS column_name, 'int' AS data_type, CAST((SELECT count(*) FILTER (WHERE "geolocation_zip_code_prefix" IS NULL) FROM geolocation) AS BIGINT) AS null_count, CAST((SELECT count(*) FROM geolocation) AS BIGINT) AS table_rows, CAST((SELECT count(*) FROM (SELECT DISTINCT "geolocation_zip_code_prefix", "geolocation_lat", "geolocation_lng", "geolocation_city", "geolocation_state" FROM geolocation)) AS BIGINT) AS table_distinct_rows
UNION ALL
SELECT 'geolocation' AS table_name, 'geolocation_lat' AS column_name, 'double' AS data_type, CAST((SELECT count(*) FILTER (WHERE "geolocation_lat" IS NULL) FROM geolocation) AS BIGINT) AS null_count, CAST((SELECT count(*) FROM geolocation) AS BIGINT) AS table_rows, CAST((SELECT count(*) FROM (SELECT DISTINCT "geolocation_zip_code_prefix", "geolocation_lat", "geolocation_lng", "geolocation_city", "geolocation_state" FROM geolocation)) AS BIGINT) AS table_distinct_rows
UNION ALL
SELECT 'geolocation' AS table_name, 'geolocation_lng' AS column_name, 'double' AS data_type, CAST((SELECT count(*) FILTER (WHERE "geolocation_lng" IS NULL) FROM geolocation) AS BIGINT) AS null_count, CAST((SELECT count(*) FROM geolocation) AS BIGINT) AS table_rows, CAST((SELECT count(*) FROM (SELECT DISTINCT "geolocation_zip_code_prefix", "geolocation_lat", "geolocation_lng", "geolocation_city", "geolocation_state" FROM geolocation)) AS BIGINT) AS table_distinct_rows
UNION ALL
SELECT 'geolocation' AS table_name, 'geolocation_city' AS column_name, 'string' AS data_type, CAST((SELECT count(*) FILTER (WHERE "geolocation_city" IS NULL) FROM geolocation) AS BIGINT) AS null_count, CAST((SELECT count(*) FROM geolocation) AS BIGINT) AS table_rows, CAST((SELECT count(*) FROM (SELECT DISTINCT "geolocation_zip_code_prefix", "geolocation_lat", "geolocation_lng", "geolocation_city", "geolocation_state" FROM geolocation)) AS BIGINT) AS table_distinct_rows
UNION ALL
SELECT 'geolocation' AS table_name, 'geolocation_state' AS column_name, 'string' AS data_type, CAST((SELECT count(*) FILTER (WHERE "geolocation_state" IS NULL) FROM geolocation) AS BIGINT) AS null_count, CAST((SELECT count(*) FROM geolocation) AS BIGINT) AS table_rows, CAST((SELECT count(*) FROM (SELECT DISTINCT "geolocation_zip_code_prefix", "geolocation_lat", "geolocation_lng", "geolocation_city", "geolocation_state" FROM geolocation)) AS BIGINT) AS table_distinct_rows
