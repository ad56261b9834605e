-- Paying people per spending tier and their share to one place.
WITH joined AS (
    SELECT c.customer_unique_id AS person, CAST(p.payment_value AS DECIMAL(18,2)) AS v
    FROM customers c
    JOIN order_headers o ON o.customer_id = c.customer_id
    JOIN order_payments p ON p.order_id = o.order_id
), totals AS (
    SELECT person, sum(v) AS total FROM joined GROUP BY person
), tiers AS (
    SELECT CASE WHEN total >= 1000 THEN 'VIP' WHEN total >= 500 THEN 'Regular' ELSE 'Normal' END AS grp
    FROM totals
), per_tier AS (
    SELECT grp, count(*) AS n FROM tiers GROUP BY grp
)
SELECT grp AS customer_group, CAST(n AS BIGINT) AS customers,
       (CASE WHEN (sum(n) OVER ()) = 0 THEN NULL ELSE (CASE WHEN ((n) < 0) <> ((sum(n) OVER ()) < 0) THEN -1 ELSE 1 END) * CAST((2 * abs(n) * 1000 + abs(sum(n) OVER ())) // (2 * abs(sum(n) OVER ())) AS DOUBLE) / 10.0 END) AS percentage
FROM per_tier
