-- Enriched item rows rolled up to one row per order.
-- include order_features
SELECT order_id, CAST(item_count AS BIGINT) AS item_count,
       CAST(distinct_product_count AS BIGINT) AS distinct_product_count,
       CAST(distinct_seller_count AS BIGINT) AS distinct_seller_count,
       price_total, price_avg, freight_value_total, freight_value_avg,
       product_name_lenght_avg, product_description_lenght_avg, product_photos_qty_avg,
       product_weight_g_avg, product_volume_cm3_avg, product_category_name_english, seller_state,
       CASE WHEN price_total > 0 THEN freight_value_total / price_total END AS freight_ratio
FROM items
