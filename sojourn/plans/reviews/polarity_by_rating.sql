SELECT rating, count(*) AS n_reviews, avg(polarity) AS avg_polarity,
    count(*) FILTER (sentiment = 'positive') AS n_positive,
    count(*) FILTER (sentiment = 'neutral') AS n_neutral,
    count(*) FILTER (sentiment = 'negative') AS n_negative
FROM review_sentiment
GROUP BY rating
