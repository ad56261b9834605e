-- Monthly rows of the five products with the most total item revenue, with an 8-character label.
WITH per_month AS (
    SELECT i.product_id, strftime(timezone('UTC', o.order_purchase_timestamp), '%Y-%m') AS month,
           sum(CAST(i.price AS DECIMAL(18,2))) AS rev
    FROM order_items i
    JOIN order_headers o ON o.order_id = i.order_id
    GROUP BY 1, 2
), growth AS (
    SELECT product_id, month, CAST(rev AS DOUBLE) AS revenue,
           CAST(rev AS DOUBLE) - lag(CAST(rev AS DOUBLE)) OVER (PARTITION BY product_id ORDER BY month) AS growth
    FROM per_month
), best AS (
    SELECT product_id FROM per_month GROUP BY product_id
    ORDER BY sum(rev) DESC, product_id ASC LIMIT 5
)
SELECT g.product_id, g.month, g.revenue, g.growth, substr(g.product_id, 1, 8) AS product_label
FROM growth g
WHERE g.product_id IN (SELECT product_id FROM best)
