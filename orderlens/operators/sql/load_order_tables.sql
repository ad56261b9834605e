-- Each batch table read and registered: its stored rows and declared columns.
SELECT 'customers' AS table_name, CAST(count(*) AS BIGINT) AS n_rows, CAST(5 AS INTEGER) AS n_columns FROM customers
UNION ALL
SELECT 'order_headers' AS table_name, CAST(count(*) AS BIGINT) AS n_rows, CAST(8 AS INTEGER) AS n_columns FROM order_headers
UNION ALL
SELECT 'order_items' AS table_name, CAST(count(*) AS BIGINT) AS n_rows, CAST(7 AS INTEGER) AS n_columns FROM order_items
UNION ALL
SELECT 'order_payments' AS table_name, CAST(count(*) AS BIGINT) AS n_rows, CAST(5 AS INTEGER) AS n_columns FROM order_payments
UNION ALL
SELECT 'order_reviews' AS table_name, CAST(count(*) AS BIGINT) AS n_rows, CAST(7 AS INTEGER) AS n_columns FROM order_reviews
UNION ALL
SELECT 'products' AS table_name, CAST(count(*) AS BIGINT) AS n_rows, CAST(9 AS INTEGER) AS n_columns FROM products
UNION ALL
SELECT 'sellers' AS table_name, CAST(count(*) AS BIGINT) AS n_rows, CAST(4 AS INTEGER) AS n_columns FROM sellers
UNION ALL
SELECT 'category_translation' AS table_name, CAST(count(*) AS BIGINT) AS n_rows, CAST(2 AS INTEGER) AS n_columns FROM category_translation
UNION ALL
SELECT 'geolocation' AS table_name, CAST(count(*) AS BIGINT) AS n_rows, CAST(5 AS INTEGER) AS n_columns FROM geolocation
