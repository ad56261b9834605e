-- Item revenue per product and UTC purchase month, with change from the product's previous month.
WITH per_month AS (
    SELECT i.product_id, strftime(timezone('UTC', o.order_purchase_timestamp), '%Y-%m') AS month,
           CAST(sum(CAST(i.price AS DECIMAL(18,2))) AS DOUBLE) AS revenue
    FROM order_items i
    JOIN order_headers o ON o.order_id = i.order_id
    GROUP BY 1, 2
)
SELECT product_id, month, revenue,
       revenue - lag(revenue) OVER (PARTITION BY product_id ORDER BY month) AS growth
FROM per_month
