WITH usage AS (
    SELECT rating, word, count(DISTINCT text_key) AS n_reviews, count(*) AS mentions,
        count(*) FILTER (negated) AS negated, avg(score) AS avg_score
    FROM opinion_mentions
    GROUP BY rating, word
)
SELECT rating,
    (row_number() OVER (PARTITION BY rating ORDER BY n_reviews DESC, word))::INT AS word_rank,
    * EXCLUDE (rating)
FROM usage
QUALIFY word_rank <= 10
