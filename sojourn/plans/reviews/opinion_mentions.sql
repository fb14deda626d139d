-- One row per occurrence of an opinion word in a curated review.
WITH tokens AS (
    SELECT text_key, rating, lower(unnest(found)) AS word, generate_subscripts(found, 1) AS place
    FROM (
        SELECT md5(review_text) AS text_key, rating,
            regexp_extract_all(replace(review_text, '’', ''''), '\p{L}+(''\p{L}+)*') AS found
        FROM clean_reviews
    )
),
in_context AS (
    SELECT text_key, rating, word, polarity,
        coalesce(lag(intensity) OVER reading, 1) AS factor,
        lag(negates, 1, false) OVER reading AS after_negation,
        lag(negates, 2, false) OVER reading AS two_after_negation
    FROM (SELECT *, word IN ('no', 'not', 'never') OR word LIKE '%n''t' AS negates FROM tokens)
    LEFT JOIN sentiment_lexicon USING (word)
    WINDOW reading AS (PARTITION BY text_key ORDER BY place)
)
SELECT text_key, rating, word, after_negation OR (factor <> 1 AND two_after_negation) AS negated,
    greatest(-1, least(1, polarity * factor)) * CASE WHEN negated THEN -0.5 ELSE 1 END AS score
FROM in_context
WHERE polarity <> 0
