-- Item price per English category and its percent of the translated total.
WITH kept AS (
    SELECT t.product_category_name_english AS name, CAST(i.price AS DECIMAL(18,2)) AS v
    FROM order_items i
    JOIN products p ON p.product_id = i.product_id
    JOIN category_translation t ON t.product_category_name = p.product_category_name
), per_category AS (
    SELECT name, sum(v) AS rev FROM kept GROUP BY name
), with_total AS (
    SELECT name, rev, CAST((rev) * 100 AS HUGEINT) AS n, CAST((sum(rev) OVER ()) * 100 AS HUGEINT) AS d FROM per_category
)
SELECT name AS product_category_name_english,
       CAST(rev AS DOUBLE) AS revenue,
       (CASE WHEN (d) = 0 THEN NULL ELSE (CASE WHEN ((n) < 0) <> ((d) < 0) THEN -1 ELSE 1 END) * CAST((2 * abs(n) * 10000 + abs(d)) // (2 * abs(d)) AS DOUBLE) / 100.0 END) AS revenue_percentage
FROM with_total
ORDER BY revenue DESC
