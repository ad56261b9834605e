-- Share of delivered orders that arrived after their estimate, per customer state as stored.
WITH kept AS (
    SELECT c.customer_state,
           o.order_delivered_customer_date > o.order_estimated_delivery_date AS late
    FROM order_headers o
    JOIN customers c ON c.customer_id = o.customer_id
    WHERE o.order_status = 'delivered'
      AND o.order_delivered_customer_date IS NOT NULL
      AND o.order_estimated_delivery_date IS NOT NULL
), per_state AS (
    SELECT customer_state, count(*) AS total, count(*) FILTER (WHERE late) AS late_n
    FROM kept GROUP BY customer_state
)
SELECT customer_state,
       CAST(total AS BIGINT) AS total_delivered_orders,
       CAST(late_n AS BIGINT) AS late_orders,
       (CASE WHEN (total) = 0 THEN NULL ELSE (CASE WHEN ((late_n) < 0) <> ((total) < 0) THEN -1 ELSE 1 END) * CAST((2 * abs(late_n) * 10000 + abs(total)) // (2 * abs(total)) AS DOUBLE) / 100.0 END) AS late_rate
FROM per_state
ORDER BY late_rate DESC
