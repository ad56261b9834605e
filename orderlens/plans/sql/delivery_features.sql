-- Delivery, delay and approval features per order.
-- include order_features
SELECT order_id, delivery_days, estimated_delivery_days, delivery_delay_days, approval_hours,
       is_late_delivery, has_delivery_info
FROM base
