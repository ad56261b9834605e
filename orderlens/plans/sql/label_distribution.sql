-- Class balance of the satisfaction label.
-- include order_features
, per_label AS (
    SELECT label, count(*) AS n FROM features GROUP BY label
)
SELECT label, CAST(n AS BIGINT) AS count,
       (CASE WHEN (sum(n) OVER ()) = 0 THEN NULL ELSE (CASE WHEN ((n) < 0) <> ((sum(n) OVER ()) < 0) THEN -1 ELSE 1 END) * CAST((2 * abs(n) * 10000 + abs(sum(n) OVER ())) // (2 * abs(sum(n) OVER ())) AS DOUBLE) / 100.0 END) AS percentage,
       CASE WHEN label = 1 THEN 'Hài lòng' WHEN label = 0 THEN 'Chưa hài lòng' END AS label_name
FROM per_label ORDER BY label
