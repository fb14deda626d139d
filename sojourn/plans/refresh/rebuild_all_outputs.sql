SELECT unnest(['reservations', 'reservations_weather']) AS table_name, count(*) AS row_count
FROM clean_reservations
UNION ALL SELECT unnest(['reviews', 'reviews_sentiment']), count(*) FROM clean_reviews
UNION ALL SELECT 'weather', count(*) FROM clean_weather
UNION ALL SELECT 'tourism_stats_officielles', count(*) FROM tourism_stats_long
UNION ALL SELECT 'client_segments', count(*) FROM client_profiles
UNION ALL SELECT 'demand_forecast', 6 * count(*) FROM demand_history_check WHERE forecastable
