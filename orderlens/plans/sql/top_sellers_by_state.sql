-- The three highest-revenue sellers of each seller state, ties by seller id.
WITH per_seller AS (
    SELECT s.seller_state, i.seller_id, sum(CAST(i.price AS DECIMAL(18,2))) AS rev
    FROM order_items i
    JOIN sellers s ON s.seller_id = i.seller_id
    GROUP BY s.seller_state, i.seller_id
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY seller_state ORDER BY rev DESC, seller_id ASC) AS rk
    FROM per_seller
)
SELECT seller_state, seller_id, CAST(rev AS DOUBLE) AS revenue, CAST(rk AS INTEGER) AS ranking
FROM ranked
WHERE rk <= 3
