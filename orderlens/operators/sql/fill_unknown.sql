-- Customer states with NULL, empty or blank values replaced by Unknown.
SELECT customer_id,
       CASE WHEN customer_state IS NULL OR trim(customer_state, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) = ''
            THEN 'Unknown' ELSE customer_state END AS customer_state
FROM customers
