-- Pairs of categories in the same order, against what chance would give.
WITH held AS (
    SELECT DISTINCT i.order_id, c.product_category_name_english AS category
    FROM order_items i
    JOIN products p ON p.product_id = i.product_id
    JOIN category_translation c ON c.product_category_name = p.product_category_name
), alone AS (
    SELECT category, count(*) AS orders FROM held GROUP BY category
), pairs AS (
    SELECT a.category AS category_a, b.category AS category_b, count(*) AS orders_both
    FROM held a JOIN held b ON a.order_id = b.order_id AND a.category < b.category
    GROUP BY ALL
)
SELECT category_a, category_b, a.orders AS orders_a, b.orders AS orders_b, orders_both,
       orders_both * (SELECT count(DISTINCT order_id) FROM held) / (a.orders * b.orders) AS lift
FROM pairs JOIN alone a ON a.category = category_a JOIN alone b ON b.category = category_b
