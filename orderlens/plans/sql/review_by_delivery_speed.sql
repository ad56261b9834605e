-- Mean score and review rows of delivered orders banded Fast / Normal / Slow by days to delivery.
WITH kept AS (
    SELECT order_id, (CAST(timezone('UTC', order_delivered_customer_date) AS DATE) - CAST(timezone('UTC', order_purchase_timestamp) AS DATE)) AS days
    FROM order_headers
    WHERE order_status = 'delivered'
      AND order_purchase_timestamp IS NOT NULL
      AND order_delivered_customer_date IS NOT NULL
), reviewed AS (
    SELECT CASE WHEN k.days <= 5 THEN 'Fast' WHEN k.days <= 10 THEN 'Normal' ELSE 'Slow' END AS grp,
           (CASE WHEN regexp_full_match(trim(r.review_score, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(r.review_score, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS DOUBLE) END) AS s
    FROM kept k
    JOIN order_reviews r ON r.order_id = k.order_id
), per_group AS (
    SELECT grp, sum(CAST(s AS DECIMAL(38,6))) AS ssum, count(s) AS sn, count(*) AS total
    FROM reviewed GROUP BY grp
)
SELECT grp AS delivery_group,
       (CASE WHEN (sn * 1000000) = 0 THEN NULL ELSE (CASE WHEN ((CAST((ssum) * 1000000 AS HUGEINT)) < 0) <> ((sn * 1000000) < 0) THEN -1 ELSE 1 END) * CAST((2 * abs(CAST((ssum) * 1000000 AS HUGEINT)) * 100 + abs(sn * 1000000)) // (2 * abs(sn * 1000000)) AS DOUBLE) / 100.0 END) AS avg_review,
       CAST(total AS BIGINT) AS total_orders
FROM per_group
ORDER BY CASE grp WHEN 'Fast' THEN 1 WHEN 'Normal' THEN 2 ELSE 3 END
