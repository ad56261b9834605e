-- Payment rows rolled up to one row per order.
-- include order_features
SELECT order_id, payment_value_total, payment_value_avg,
       CAST(payment_installments_max AS INTEGER) AS payment_installments_max,
       CAST(payment_count AS BIGINT) AS payment_count, payment_type
FROM pay
