SELECT 'reservations' AS table_name, count(*) AS row_count,
    coalesce(sum(duration_nights), 0)::BIGINT AS control_total
FROM clean_reservations
UNION ALL
SELECT 'client_segments', count(*),
    coalesce(sum(nb_reservations) FILTER (isfinite(avg_spend + avg_lead_time)), 0)::BIGINT
FROM client_profiles
UNION ALL
SELECT 'reviews', count(*), coalesce(sum(review_length), 0)::BIGINT
FROM clean_reviews
UNION ALL
SELECT 'reviews_sentiment', count(*), count(*) FILTER (sentiment = 'positive')
FROM review_sentiment
