-- Distance, freight, delivery time and lateness between seller and customer states.
WITH places AS (
    SELECT zip, avg(lat) AS lat, avg(lng) AS lng
    FROM (SELECT DISTINCT geolocation_zip_code_prefix AS zip, geolocation_lat AS lat, geolocation_lng AS lng FROM geolocation)
    GROUP BY zip
), sold AS (
    SELECT s.seller_state, c.customer_state, CAST(i.freight_value AS DECIMAL(18, 2)) AS freight,
           -- the angle between both places, from the length of the straight line through the globe
           6371 * 2 * asin(sqrt(power(cos(radians(p.lat)) * cos(radians(p.lng)) - cos(radians(q.lat)) * cos(radians(q.lng)), 2)
                              + power(cos(radians(p.lat)) * sin(radians(p.lng)) - cos(radians(q.lat)) * sin(radians(q.lng)), 2)
                              + power(sin(radians(p.lat)) - sin(radians(q.lat)), 2)) / 2) AS km,
           CASE WHEN o.order_status = 'delivered' AND o.order_delivered_customer_date IS NOT NULL THEN date_diff('day', o.order_purchase_timestamp, o.order_delivered_customer_date) END AS days,
           o.order_status = 'delivered' AND o.order_delivered_customer_date IS NOT NULL AND o.order_delivered_customer_date > o.order_estimated_delivery_date AS late
    FROM order_items i
    JOIN order_headers o USING (order_id)
    JOIN customers c USING (customer_id)
    JOIN sellers s USING (seller_id)
    LEFT JOIN places p ON p.zip = s.seller_zip_code_prefix
    LEFT JOIN places q ON q.zip = c.customer_zip_code_prefix
)
SELECT seller_state, customer_state, count(*) AS items, count(km) AS located_items, avg(km) AS avg_distance_km,
       CAST((2 * CAST((100 * sum(freight)) AS HUGEINT) * 100 + (100 * count(freight))) // nullif(2 * (100 * count(freight)), 0) AS DOUBLE) / 100.0 AS avg_freight,
       sign(sum(days)) * CAST((2 * CAST(abs(sum(days)) AS HUGEINT) * 100 + count(days)) // nullif(2 * count(days), 0) AS DOUBLE) / 100.0 AS avg_delivery_days,
       CAST((2 * CAST(count(*) FILTER (WHERE late) AS HUGEINT) * 10000 + count(days)) // nullif(2 * count(days), 0) AS DOUBLE) / 100.0 AS late_rate
FROM sold GROUP BY seller_state, customer_state
