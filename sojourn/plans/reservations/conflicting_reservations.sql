-- A value is wrapped in a list so that count(DISTINCT) counts null as well.
SELECT reservation_id, count(*) AS n_deliveries,
    count(DISTINCT (client_id, destination, booking_date, travel_date, duration_nights,
        n_travelers, price_per_night, total_price, nationality, client_age)) AS n_versions,
    concat_ws(',',
        CASE WHEN count(DISTINCT [client_id]) > 1 THEN 'client_id' END,
        CASE WHEN count(DISTINCT [destination]) > 1 THEN 'destination' END,
        CASE WHEN count(DISTINCT [booking_date]) > 1 THEN 'booking_date' END,
        CASE WHEN count(DISTINCT [travel_date]) > 1 THEN 'travel_date' END,
        CASE WHEN count(DISTINCT [duration_nights]) > 1 THEN 'duration_nights' END,
        CASE WHEN count(DISTINCT [n_travelers]) > 1 THEN 'n_travelers' END,
        CASE WHEN count(DISTINCT [price_per_night]) > 1 THEN 'price_per_night' END,
        CASE WHEN count(DISTINCT [total_price]) > 1 THEN 'total_price' END,
        CASE WHEN count(DISTINCT [nationality]) > 1 THEN 'nationality' END,
        CASE WHEN count(DISTINCT [client_age]) > 1 THEN 'client_age' END
    ) AS changed_columns,
    min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at
FROM parsed_reservations
WHERE reason IS NULL AND reservation_id IS NOT NULL
GROUP BY reservation_id
HAVING n_versions > 1
