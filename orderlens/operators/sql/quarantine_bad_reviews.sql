-- Review rows failing a score or date check, with every failed check named in order.
WITH checked AS (
    SELECT review_id, order_id, review_score, review_creation_date, review_answer_timestamp,
           list_filter([
               CASE WHEN (CASE WHEN regexp_full_match(trim(review_score, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(review_score, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS DOUBLE) END) IS NULL OR (CASE WHEN regexp_full_match(trim(review_score, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(review_score, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS DOUBLE) END) NOT IN (1, 2, 3, 4, 5) THEN 'bad_score' END,
               CASE WHEN (CASE WHEN regexp_full_match(trim(review_creation_date, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN timezone('UTC', TRY_CAST(try_strptime(trim(review_creation_date, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '%Y-%m-%d %H:%M:%S') AS TIMESTAMP)) END) IS NULL THEN 'bad_creation_date' END,
               CASE WHEN (CASE WHEN regexp_full_match(trim(review_answer_timestamp, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN timezone('UTC', TRY_CAST(try_strptime(trim(review_answer_timestamp, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '%Y-%m-%d %H:%M:%S') AS TIMESTAMP)) END) IS NULL THEN 'bad_answer_timestamp' END
           ], lambda x: x IS NOT NULL) AS reasons
    FROM order_reviews
)
SELECT * FROM checked WHERE len(reasons) > 0
