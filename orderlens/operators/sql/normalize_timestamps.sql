-- Review date texts parsed as UTC yyyy-MM-dd HH:mm:ss; anything else NULL.
SELECT review_id, order_id,
       (CASE WHEN regexp_full_match(trim(review_creation_date, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN timezone('UTC', TRY_CAST(try_strptime(trim(review_creation_date, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '%Y-%m-%d %H:%M:%S') AS TIMESTAMP)) END) AS review_creation_date,
       (CASE WHEN regexp_full_match(trim(review_answer_timestamp, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN timezone('UTC', TRY_CAST(try_strptime(trim(review_answer_timestamp, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '%Y-%m-%d %H:%M:%S') AS TIMESTAMP)) END) AS review_answer_timestamp
FROM order_reviews
