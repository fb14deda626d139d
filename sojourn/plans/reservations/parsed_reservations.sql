-- Every raw booking, parsed, with the first check that it fails and its place among the valid
-- deliveries of its id.
WITH parsed AS (
    SELECT * REPLACE (
        nullif(reservation_id, '') AS reservation_id,
        nullif(client_id, '') AS client_id,
        nullif(destination, '') AS destination,
        nullif(nationality, '') AS nationality,
        try_cast(regexp_extract(booking_date, '^ *(\d{4}-\d\d?-\d\d?)([ T]|$)', 1) AS DATE)
            AS booking_date,
        try_cast(regexp_extract(travel_date, '^ *(\d{4}-\d\d?-\d\d?)([ T]|$)', 1) AS DATE)
            AS travel_date
    )
    FROM reservations
),
judged AS (
    SELECT *, CASE
        WHEN destination IS NULL THEN 'no_destination'
        WHEN (total_price > 0) IS NOT TRUE THEN 'bad_total_price'
        WHEN (duration_nights > 0) IS NOT TRUE THEN 'bad_nights'
        WHEN (n_travelers > 0) IS NOT TRUE THEN 'bad_travelers'
    END AS reason
    FROM parsed
)
SELECT *, row_number() OVER (
    PARTITION BY reservation_id, reason
    ORDER BY landed_at, client_id, destination, booking_date, travel_date, duration_nights,
        n_travelers, price_per_night, total_price, nationality, client_age
) AS place
FROM judged
