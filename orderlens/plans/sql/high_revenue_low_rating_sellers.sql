-- Sellers above the mean revenue on reviewed orders with rounded mean score below 4 and 10+ reviews.
WITH per_order AS (
    SELECT seller_id, order_id, sum(CAST(price AS DECIMAL(18,2))) AS rev
    FROM order_items GROUP BY seller_id, order_id
), joined AS (
    SELECT po.seller_id, po.order_id, po.rev, r.review_id, (CASE WHEN regexp_full_match(trim(r.review_score, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(r.review_score, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS DOUBLE) END) AS s
    FROM per_order po
    JOIN order_reviews r ON r.order_id = po.order_id
), per_seller AS (
    SELECT seller_id,
           count(DISTINCT order_id) AS order_count,
           round(sum(rev), 2) AS rev,
           count(DISTINCT review_id) AS review_count,
           (CASE WHEN (count(s) * 1000000) = 0 THEN NULL ELSE (CASE WHEN ((CAST((sum(CAST(s AS DECIMAL(38,6)))) * 1000000 AS HUGEINT)) < 0) <> ((count(s) * 1000000) < 0) THEN -1 ELSE 1 END) * CAST((2 * abs(CAST((sum(CAST(s AS DECIMAL(38,6)))) * 1000000 AS HUGEINT)) * 100 + abs(count(s) * 1000000)) // (2 * abs(count(s) * 1000000)) AS DOUBLE) / 100.0 END) AS avg_review
    FROM joined GROUP BY seller_id
)
SELECT seller_id,
       CAST(order_count AS BIGINT) AS order_count,
       CAST(rev AS DOUBLE) AS revenue,
       CAST(review_count AS BIGINT) AS review_count,
       avg_review
FROM per_seller
WHERE CAST(rev AS DECIMAL(38,2)) * (SELECT count(*) FROM per_seller) > (SELECT sum(rev) FROM per_seller)
  AND avg_review < 4
  AND review_count >= 10
ORDER BY revenue DESC
