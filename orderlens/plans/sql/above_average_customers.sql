-- People whose total payments exceed the exact mean total of paying people.
WITH joined AS (
    SELECT c.customer_unique_id AS person, CAST(p.payment_value AS DECIMAL(18,2)) AS v
    FROM customers c
    JOIN order_headers o ON o.customer_id = c.customer_id
    JOIN order_payments p ON p.order_id = o.order_id
), totals AS (
    SELECT person, sum(v) AS total FROM joined GROUP BY person
)
SELECT person AS customer_unique_id, CAST(total AS DOUBLE) AS total_spending
FROM totals
WHERE CAST(total AS DECIMAL(38,2)) * (SELECT count(*) FROM totals) > (SELECT sum(total) FROM totals)
