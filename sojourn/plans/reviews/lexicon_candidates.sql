WITH used AS (
    SELECT DISTINCT md5(review_text) AS text_key, rating, lower(unnest(
        regexp_extract_all(replace(review_text, '’', ''''), '\p{L}+(''\p{L}+)*')
    )) AS word
    FROM clean_reviews
)
SELECT word, count(*) AS n_reviews, avg(rating) AS avg_rating,
    avg_rating - (SELECT avg(rating) FROM clean_reviews) AS rating_shift
FROM used ANTI JOIN sentiment_lexicon USING (word)
WHERE word NOT IN ('no', 'not', 'never') AND word NOT LIKE '%n''t'
GROUP BY word
HAVING n_reviews >= 20 AND abs(rating_shift) >= 0.5
