-- Category index per categorical column by training frequency, ties by value.
-- include order_features
, long AS (
    UNPIVOT (SELECT order_status, payment_type, customer_state, seller_state, product_category_name_english
             FROM tagged WHERE split = 'train')
    ON order_status, payment_type, customer_state, seller_state, product_category_name_english
    INTO NAME column_name VALUE category
), counts AS (
    SELECT column_name, category, count(*) AS n FROM long GROUP BY column_name, category
)
SELECT column_name, category,
       CAST(row_number() OVER (PARTITION BY column_name ORDER BY n DESC, category ASC) - 1 AS INTEGER) AS category_index
FROM counts
