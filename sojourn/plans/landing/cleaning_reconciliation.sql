WITH counted AS (
    SELECT 'reservations' AS feed, count(*) AS input_rows,
        count(*) FILTER (reason IS NULL) AS valid_rows,
        (SELECT count(*) FROM clean_reservations) AS kept_rows
    FROM parsed_reservations
    UNION ALL
    SELECT 'reviews', count(*),
        count(*) FILTER (length(trim(review, ' ')) >= 11 AND rating BETWEEN 1 AND 5),
        (SELECT count(*) FROM clean_reviews)
    FROM reviews
    UNION ALL
    SELECT 'weather', count(*),
        count(*) FILTER (destination <> '' AND temp_max IS NOT NULL),
        (SELECT count(*) FROM clean_weather)
    FROM weather
)
SELECT feed, input_rows, input_rows - valid_rows AS invalid_rows,
    valid_rows - kept_rows AS duplicate_rows, kept_rows
FROM counted
