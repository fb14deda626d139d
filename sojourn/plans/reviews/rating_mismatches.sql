SELECT review_text, rating, polarity, sentiment
FROM review_sentiment
WHERE (rating <= 2 AND sentiment = 'positive') OR (rating >= 4 AND sentiment = 'negative')
