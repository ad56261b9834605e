-- Payments per UTC purchase month with the change from the previous month present.
WITH joined AS (
    SELECT strftime(timezone('UTC', o.order_purchase_timestamp), '%Y-%m') AS month,
           CAST(p.payment_value AS DECIMAL(18,2)) AS v
    FROM order_payments p
    JOIN order_headers o ON o.order_id = p.order_id
), monthly AS (
    SELECT month, CAST(sum(v) AS DOUBLE) AS revenue FROM joined GROUP BY month
)
SELECT month, revenue, revenue - lag(revenue) OVER (ORDER BY month) AS revenue_growth
FROM monthly
ORDER BY month
