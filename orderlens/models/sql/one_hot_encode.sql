-- One-hot slot and width of every order's value in each categorical column.
-- include order_features
, long_all AS (
    UNPIVOT (SELECT order_id, order_status, payment_type, customer_state, seller_state, product_category_name_english, split
             FROM tagged)
    ON order_status, payment_type, customer_state, seller_state, product_category_name_english
    INTO NAME column_name VALUE category
), counts AS (
    SELECT column_name, category, count(*) AS n FROM long_all WHERE split = 'train' GROUP BY column_name, category
), idx AS (
    SELECT column_name, category,
           row_number() OVER (PARTITION BY column_name ORDER BY n DESC, category ASC) - 1 AS category_index
    FROM counts
), sizes AS (
    SELECT column_name, count(*) + 1 AS size FROM idx GROUP BY column_name
)
SELECT l.order_id, l.column_name,
       CAST(coalesce(i.category_index, s.size - 1) AS INTEGER) AS slot,
       CAST(s.size AS INTEGER) AS size
FROM long_all l
LEFT JOIN idx i ON i.column_name = l.column_name AND i.category = l.category
JOIN sizes s ON s.column_name = l.column_name
