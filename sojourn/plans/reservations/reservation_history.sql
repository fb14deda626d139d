WITH deliveries AS (
    SELECT *, row(
        client_id, destination, booking_date, travel_date, duration_nights, n_travelers,
        price_per_night, total_price, nationality, client_age
    ) AS terms
    FROM parsed_reservations
    WHERE reason IS NULL AND reservation_id IS NOT NULL
    QUALIFY place = min(place) OVER (PARTITION BY reservation_id, landed_at)
),
changes AS (
    SELECT * FROM deliveries
    QUALIFY terms IS DISTINCT FROM lag(terms) OVER (PARTITION BY reservation_id ORDER BY landed_at)
)
SELECT reservation_id, (row_number() OVER in_order)::INT AS version_no, client_id, destination,
    booking_date, travel_date, duration_nights, n_travelers, price_per_night, total_price,
    nationality, client_age, landed_at AS valid_from, lead(landed_at) OVER in_order AS valid_to
FROM changes
WINDOW in_order AS (PARTITION BY reservation_id ORDER BY landed_at)
