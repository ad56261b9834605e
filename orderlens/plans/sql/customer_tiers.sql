-- Every paying person labelled VIP (from 1000), Regular (from 500) or Normal.
WITH joined AS (
    SELECT c.customer_unique_id AS person, CAST(p.payment_value AS DECIMAL(18,2)) AS v
    FROM customers c
    JOIN order_headers o ON o.customer_id = c.customer_id
    JOIN order_payments p ON p.order_id = o.order_id
), totals AS (
    SELECT person, sum(v) AS total FROM joined GROUP BY person
)
SELECT person AS customer_unique_id,
       CAST(total AS DOUBLE) AS spending,
       CASE WHEN total >= 1000 THEN 'VIP' WHEN total >= 500 THEN 'Regular' ELSE 'Normal' END AS customer_group
FROM totals
