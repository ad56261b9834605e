-- Every city spelling of customers, sellers and locations with the city's most used clean name.
WITH spellings AS (
    SELECT customer_city AS spelling FROM customers
    UNION ALL SELECT seller_city FROM sellers
    UNION ALL SELECT geolocation_city FROM geolocation
), cleaned AS (
    SELECT spelling, count(*) AS row_count,
           nfc_normalize(lower(trim(regexp_replace(split_part(spelling, '/', 1), '\s+', ' ', 'g')))) AS clean
    FROM spellings GROUP BY spelling
), names AS (
    SELECT clean, strip_accents(clean) AS letters, sum(row_count) AS used FROM cleaned GROUP BY clean
), cities AS (
    SELECT letters, clean AS city FROM names
    QUALIFY row_number() OVER (PARTITION BY letters ORDER BY used DESC, clean) = 1
)
SELECT spelling, city, row_count FROM cleaned JOIN cities ON cities.letters = strip_accents(cleaned.clean)
