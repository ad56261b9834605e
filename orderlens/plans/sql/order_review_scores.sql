-- Mean parsed review score per reviewed order.
-- include order_features
SELECT order_id, CAST(review_score AS DOUBLE) AS review_score FROM scores
