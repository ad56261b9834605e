-- Words of review titles and messages, with the share of dissatisfied reviews among those that hold them.
WITH reviews AS (
    SELECT row_number() OVER () AS id, concat_ws(' ', review_comment_title, review_comment_message) AS text,
           CASE WHEN regexp_full_match(trim(review_score, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                THEN TRY_CAST(trim(review_score, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS DOUBLE) END AS score
    FROM order_reviews
), words AS (
    SELECT DISTINCT id, score, nfc_normalize(lower(unnest(regexp_extract_all(text, '[\p{L}\p{M}]+')))) AS word FROM reviews
)
SELECT word, count(*) AS reviews, count(*) FILTER (WHERE score < 4 OR score IS NULL) AS dissatisfied,
       CAST((2 * CAST(count(*) FILTER (WHERE score < 4 OR score IS NULL) AS HUGEINT) * 10000 + count(*)) // nullif(2 * count(*), 0) AS DOUBLE) / 100.0 AS dissatisfied_percentage
FROM words GROUP BY word
