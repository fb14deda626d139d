WITH means AS (
    SELECT text_key, round(avg(score), 9) AS mean FROM opinion_mentions GROUP BY text_key
)
SELECT r.*, coalesce(mean, 0)::FLOAT AS polarity,
    CASE WHEN mean > 0.1 THEN 'positive' WHEN mean < -0.1 THEN 'negative' ELSE 'neutral' END
        AS sentiment
FROM clean_reviews AS r
LEFT JOIN means ON text_key = md5(review_text)
