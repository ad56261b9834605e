-- One row per selling seller: revenue, volume, late-delivery rate and mean review score.
WITH items AS (
    SELECT seller_id, count(*) AS item_rows, sum(CAST(price AS DECIMAL(18,2))) AS rev,
           count(DISTINCT order_id) AS order_count
    FROM order_items GROUP BY seller_id
), seller_orders AS (
    SELECT DISTINCT seller_id, order_id FROM order_items
), delivery AS (
    SELECT so.seller_id,
           count(*) FILTER (WHERE o.order_status = 'delivered'
                              AND o.order_delivered_customer_date IS NOT NULL
                              AND o.order_estimated_delivery_date IS NOT NULL) AS delivered_orders,
           count(*) FILTER (WHERE o.order_status = 'delivered'
                              AND o.order_delivered_customer_date IS NOT NULL
                              AND o.order_estimated_delivery_date IS NOT NULL
                              AND o.order_delivered_customer_date > o.order_estimated_delivery_date) AS late_orders
    FROM seller_orders so
    LEFT JOIN order_headers o ON o.order_id = so.order_id
    GROUP BY so.seller_id
), scores AS (
    SELECT so.seller_id, sum(CAST((CASE WHEN regexp_full_match(trim(r.review_score, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(r.review_score, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS DOUBLE) END) AS DECIMAL(38,6))) AS ssum,
           count((CASE WHEN regexp_full_match(trim(r.review_score, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(r.review_score, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS DOUBLE) END)) AS sn
    FROM seller_orders so
    JOIN order_reviews r ON r.order_id = so.order_id
    GROUP BY so.seller_id
)
SELECT i.seller_id, s.seller_state,
       CAST(i.item_rows AS BIGINT) AS item_rows,
       CAST(i.rev AS DOUBLE) AS revenue,
       CAST(i.order_count AS BIGINT) AS order_count,
       CAST(d.delivered_orders AS BIGINT) AS delivered_orders,
       CAST(d.late_orders AS BIGINT) AS late_orders,
       (CASE WHEN (d.delivered_orders) = 0 THEN NULL ELSE (CASE WHEN ((d.late_orders) < 0) <> ((d.delivered_orders) < 0) THEN -1 ELSE 1 END) * CAST((2 * abs(d.late_orders) * 10000 + abs(d.delivered_orders)) // (2 * abs(d.delivered_orders)) AS DOUBLE) / 100.0 END) AS late_rate,
       (CASE WHEN (coalesce(sc.sn, 0) * 1000000) = 0 THEN NULL ELSE (CASE WHEN ((CAST((sc.ssum) * 1000000 AS HUGEINT)) < 0) <> ((coalesce(sc.sn, 0) * 1000000) < 0) THEN -1 ELSE 1 END) * CAST((2 * abs(CAST((sc.ssum) * 1000000 AS HUGEINT)) * 100 + abs(coalesce(sc.sn, 0) * 1000000)) // (2 * abs(coalesce(sc.sn, 0) * 1000000)) AS DOUBLE) / 100.0 END) AS avg_review
FROM items i
JOIN delivery d ON d.seller_id = i.seller_id
LEFT JOIN sellers s ON s.seller_id = i.seller_id
LEFT JOIN scores sc ON sc.seller_id = i.seller_id
