-- Per customer state: delivered orders, mean days to delivery, late share and mean review score.
WITH kept AS (
    SELECT o.order_id, c.customer_state,
           (CAST(timezone('UTC', o.order_delivered_customer_date) AS DATE) - CAST(timezone('UTC', o.order_purchase_timestamp) AS DATE)) AS days,
           o.order_delivered_customer_date > o.order_estimated_delivery_date AS late
    FROM order_headers o
    JOIN customers c ON c.customer_id = o.customer_id
    WHERE o.order_status = 'delivered'
      AND o.order_delivered_customer_date IS NOT NULL
      AND o.order_estimated_delivery_date IS NOT NULL
), per_state AS (
    SELECT customer_state, count(*) AS n, sum(days) AS dsum, count(days) AS dn,
           count(*) FILTER (WHERE late) AS late_n
    FROM kept GROUP BY customer_state
), scores AS (
    SELECT k.customer_state, sum(CAST((CASE WHEN regexp_full_match(trim(r.review_score, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(r.review_score, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS DOUBLE) END) AS DECIMAL(38,6))) AS ssum,
           count((CASE WHEN regexp_full_match(trim(r.review_score, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(r.review_score, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS DOUBLE) END)) AS sn
    FROM kept k
    JOIN order_reviews r ON r.order_id = k.order_id
    GROUP BY k.customer_state
)
SELECT g.customer_state,
       CAST(g.n AS BIGINT) AS delivered_orders,
       (CASE WHEN (dn) = 0 THEN NULL ELSE (CASE WHEN ((dsum) < 0) <> ((dn) < 0) THEN -1 ELSE 1 END) * CAST((2 * abs(dsum) * 100 + abs(dn)) // (2 * abs(dn)) AS DOUBLE) / 100.0 END) AS avg_delivery_days,
       (CASE WHEN (n) = 0 THEN NULL ELSE (CASE WHEN ((late_n) < 0) <> ((n) < 0) THEN -1 ELSE 1 END) * CAST((2 * abs(late_n) * 10000 + abs(n)) // (2 * abs(n)) AS DOUBLE) / 100.0 END) AS late_rate,
       (CASE WHEN (coalesce(sc.sn, 0) * 1000000) = 0 THEN NULL ELSE (CASE WHEN ((CAST((sc.ssum) * 1000000 AS HUGEINT)) < 0) <> ((coalesce(sc.sn, 0) * 1000000) < 0) THEN -1 ELSE 1 END) * CAST((2 * abs(CAST((sc.ssum) * 1000000 AS HUGEINT)) * 100 + abs(coalesce(sc.sn, 0) * 1000000)) // (2 * abs(coalesce(sc.sn, 0) * 1000000)) AS DOUBLE) / 100.0 END) AS avg_review
FROM per_state g
LEFT JOIN scores sc ON sc.customer_state IS NOT DISTINCT FROM g.customer_state
