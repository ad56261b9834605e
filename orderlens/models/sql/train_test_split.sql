-- Train or test per feature-table order from the MD5 of '42:' and its id.
-- include order_features
SELECT order_id, split FROM tagged
