SELECT sentiment, count(*) AS n_reviews
FROM review_sentiment
GROUP BY sentiment
