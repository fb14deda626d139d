SELECT review_text, rating, polarity, sentiment,
    CASE WHEN landed_at < TIMESTAMPTZ '2026-01-01 00:00:00+00' THEN 1 ELSE 2 END AS run_no
FROM review_sentiment
