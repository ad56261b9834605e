-- One row per reviewed order: label, 27 numeric and 5 categorical features.
-- include order_features
SELECT order_id, review_score, label, payment_value_total, payment_value_avg, payment_installments_max, payment_count, item_count, distinct_product_count, distinct_seller_count, price_total, price_avg, freight_value_total, freight_value_avg, freight_ratio, product_name_lenght_avg, product_description_lenght_avg, product_photos_qty_avg, product_weight_g_avg, product_volume_cm3_avg, delivery_days, estimated_delivery_days, delivery_delay_days, approval_hours, is_late_delivery, has_delivery_info, same_customer_seller_state, purchase_year, purchase_month, purchase_dayofweek, order_status, payment_type, customer_state, seller_state, product_category_name_english
FROM features
