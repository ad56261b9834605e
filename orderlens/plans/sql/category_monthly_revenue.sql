-- Item revenue per English category and UTC purchase month, with its share of the month.
WITH kept AS (
    SELECT t.product_category_name_english AS name, strftime(timezone('UTC', o.order_purchase_timestamp), '%Y-%m') AS month,
           CAST(i.price AS DECIMAL(18,2)) AS v
    FROM order_items i
    JOIN order_headers o ON o.order_id = i.order_id
    JOIN products p ON p.product_id = i.product_id
    JOIN category_translation t ON t.product_category_name = p.product_category_name
), per_cell AS (
    SELECT name, month, sum(v) AS rev FROM kept GROUP BY name, month
)
SELECT name AS product_category_name_english, month,
       CAST(rev AS DOUBLE) AS revenue,
       (CASE WHEN (CAST((sum(rev) OVER (PARTITION BY month)) * 100 AS HUGEINT)) = 0 THEN NULL ELSE (CASE WHEN ((CAST((rev) * 100 AS HUGEINT)) < 0) <> ((CAST((sum(rev) OVER (PARTITION BY month)) * 100 AS HUGEINT)) < 0) THEN -1 ELSE 1 END) * CAST((2 * abs(CAST((rev) * 100 AS HUGEINT)) * 10000 + abs(CAST((sum(rev) OVER (PARTITION BY month)) * 100 AS HUGEINT))) // (2 * abs(CAST((sum(rev) OVER (PARTITION BY month)) * 100 AS HUGEINT))) AS DOUBLE) / 100.0 END) AS month_share
FROM per_cell
