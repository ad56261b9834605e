-- One order event per cart with a line of positive quantity.
WITH kept AS (
    SELECT * FROM cart_lines WHERE quantity > 0
), carts AS (
    SELECT cart_id,
           max(order_id) AS order_id,
           max(customer_id) AS customer_id,
           min(order_time) AS order_time,
           string_agg(product_id, ', ' ORDER BY line_no, product_id, product_category_name) AS product_id,
           string_agg(product_category_name, ', ' ORDER BY line_no, product_id, product_category_name) AS product_category_name,
           round(sum(CAST(unit_price AS DECIMAL(38,10)) * quantity), 2) AS price,
           max(freight_value) AS freight_value,
           max(payment_type) AS payment_type,
           max(customer_city) AS customer_city
    FROM kept GROUP BY cart_id
)
SELECT order_id, customer_id,
       strftime(timezone('UTC', order_time), '%Y-%m-%d %H:%M:%S') AS order_purchase_timestamp,
       product_id, product_category_name,
       CAST(price AS DOUBLE) AS price,
       CAST(freight_value AS DOUBLE) AS freight_value,
       payment_type,
       CAST(round(price + CAST(freight_value AS DECIMAL(38,10)), 2) AS DOUBLE) AS payment_value,
       customer_city
FROM carts
