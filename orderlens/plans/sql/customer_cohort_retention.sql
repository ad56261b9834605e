-- People of each first-purchase month who buy again in later months.
WITH bought AS (
    SELECT DISTINCT c.customer_unique_id AS person, date_trunc('month', o.order_purchase_timestamp) AS month
    FROM order_headers o JOIN customers c USING (customer_id)
), cohorts AS (
    SELECT person, min(month) AS cohort FROM bought GROUP BY person
), sizes AS (
    SELECT cohort, count(*) AS cohort_size FROM cohorts GROUP BY cohort
)
SELECT strftime(cohort, '%Y-%m') AS cohort, CAST(date_diff('month', cohort, month) AS INTEGER) AS months_since,
       cohort_size, count(*) AS buyers,
       CAST((2 * CAST(count(*) AS HUGEINT) * 10000 + cohort_size) // nullif(2 * cohort_size, 0) AS DOUBLE) / 100.0 AS retention
FROM bought JOIN cohorts USING (person) JOIN sizes USING (cohort)
GROUP BY cohort, month, cohort_size
