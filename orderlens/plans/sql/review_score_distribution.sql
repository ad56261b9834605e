-- Reviewed orders per mean review score, NULL first.
-- include order_features
SELECT CAST(review_score AS DOUBLE) AS review_score, CAST(count(*) AS BIGINT) AS orders
FROM scores GROUP BY review_score ORDER BY review_score ASC NULLS FIRST
