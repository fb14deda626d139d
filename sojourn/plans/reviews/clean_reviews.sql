-- The curated reviews, without the time of ingestion.
SELECT trim(review, ' ') AS review_text, rating, landed_at,
    length(review_text)::INT AS review_length
FROM reviews
WHERE length(review_text) >= 11 AND rating BETWEEN 1 AND 5
QUALIFY row_number() OVER (PARTITION BY review_text ORDER BY landed_at, rating) = 1
