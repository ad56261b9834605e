-- Orders per UTC purchase month and exact status, with each status's share of the month.
WITH per_cell AS (
    SELECT strftime(timezone('UTC', order_purchase_timestamp), '%Y-%m') AS month, order_status, count(*) AS n
    FROM order_headers GROUP BY 1, 2
)
SELECT month, order_status, CAST(n AS BIGINT) AS orders,
       (CASE WHEN (sum(n) OVER (PARTITION BY month)) = 0 THEN NULL ELSE (CASE WHEN ((n) < 0) <> ((sum(n) OVER (PARTITION BY month)) < 0) THEN -1 ELSE 1 END) * CAST((2 * abs(n) * 10000 + abs(sum(n) OVER (PARTITION BY month))) // (2 * abs(sum(n) OVER (PARTITION BY month))) AS DOUBLE) / 100.0 END) AS month_share
FROM per_cell
