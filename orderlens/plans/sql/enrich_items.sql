-- Every item row with product measures, English category, seller state and volume.
-- include order_features
SELECT order_id, CAST(order_item_id AS INTEGER) AS order_item_id, product_id, seller_id, price, freight_value,
       product_category_name, product_category_name_english, product_name_lenght, product_description_lenght,
       product_photos_qty, product_weight_g, product_volume_cm3, seller_state
FROM enriched
