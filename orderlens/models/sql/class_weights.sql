-- Balancing weight per label from the training orders.
-- include order_features
, per_label AS (
    SELECT label, count(*) AS n FROM tagged WHERE split = 'train' GROUP BY label
)
SELECT label, CAST(sum(n) OVER () AS DOUBLE) / CAST(count(*) OVER () * n AS DOUBLE) AS class_weight
FROM per_label
