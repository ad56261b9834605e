-- Every topic record as a decoded event, retries included, without processing time.
WITH raw AS (
    SELECT "partition", "offset", "timestamp", TRY(decode(value)) AS t FROM order_events
), checked AS (
    SELECT *, coalesce(CASE WHEN json_valid(t) THEN json_type(t) = 'OBJECT' END, false) AS valid FROM raw
), objects AS (
    SELECT "partition", "offset", "timestamp", valid, CASE WHEN valid THEN t ELSE '{}' END AS j FROM checked
), decoded AS (
    SELECT CAST("partition" AS INTEGER) AS "partition",
           CAST("offset" AS BIGINT) AS "offset",
           "timestamp",
           CASE WHEN valid THEN json_extract_string(j, '$.order_id') END AS order_id,
           CASE WHEN valid THEN json_extract_string(j, '$.customer_id') END AS customer_id,
           CASE WHEN valid THEN json_extract_string(j, '$.order_purchase_timestamp') END AS order_purchase_timestamp,
           CASE WHEN valid THEN json_extract_string(j, '$.product_id') END AS product_id,
           CASE WHEN valid THEN json_extract_string(j, '$.product_category_name') END AS product_category_name,
           CASE WHEN valid THEN (CASE WHEN json_type(j, '$.price') IN ('DOUBLE', 'UBIGINT', 'BIGINT', 'HUGEINT') THEN CAST(json_extract(j, '$.price') AS DOUBLE) END) END AS price,
           CASE WHEN valid THEN (CASE WHEN json_type(j, '$.freight_value') IN ('DOUBLE', 'UBIGINT', 'BIGINT', 'HUGEINT') THEN CAST(json_extract(j, '$.freight_value') AS DOUBLE) END) END AS freight_value,
           CASE WHEN valid THEN json_extract_string(j, '$.payment_type') END AS payment_type,
           CASE WHEN valid THEN (CASE WHEN json_type(j, '$.payment_value') IN ('DOUBLE', 'UBIGINT', 'BIGINT', 'HUGEINT') THEN CAST(json_extract(j, '$.payment_value') AS DOUBLE) END) END AS payment_value,
           CASE WHEN valid THEN json_extract_string(j, '$.customer_city') END AS customer_city
    FROM objects
)
SELECT order_id, customer_id, order_purchase_timestamp, product_id, product_category_name, price, freight_value, payment_type, payment_value, customer_city
FROM decoded
