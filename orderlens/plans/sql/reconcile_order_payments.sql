-- Whether the payments of each order cover its items and freight; copies of a line count once.
WITH charges AS (
    SELECT order_id, sum(amount) AS charged FROM (
        SELECT DISTINCT ON (order_id, order_item_id) order_id,
               CAST(price AS DECIMAL(18, 2)) + coalesce(CAST(freight_value AS DECIMAL(18, 2)), 0) AS amount
        FROM order_items)
    GROUP BY order_id
), payments AS (
    SELECT order_id, sum(amount) AS paid FROM (
        SELECT DISTINCT ON (order_id, payment_sequential) order_id, CAST(payment_value AS DECIMAL(18, 2)) AS amount
        FROM order_payments)
    GROUP BY order_id
), ids AS (
    SELECT order_id FROM order_headers UNION SELECT order_id FROM order_items UNION SELECT order_id FROM order_payments
)
SELECT order_id, CAST(charged AS DOUBLE) AS charged, CAST(paid AS DOUBLE) AS paid,
       CAST(paid - charged AS DOUBLE) AS difference,
       CASE WHEN order_id NOT IN (SELECT order_id FROM order_headers) THEN 'missing_order'
            WHEN charged IS NULL THEN 'missing_items'
            WHEN paid IS NULL THEN 'missing_payment'
            WHEN paid = charged THEN 'matched'
            WHEN paid < charged THEN 'underpaid'
            ELSE 'overpaid' END AS result
FROM ids LEFT JOIN charges USING (order_id) LEFT JOIN payments USING (order_id)
