-- UTC purchase year, month and day of week (Sunday 1) per order.
-- include order_features
SELECT order_id, purchase_year, purchase_month, purchase_dayofweek FROM base
