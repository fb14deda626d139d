SELECT * EXCLUDE (reason, place), (travel_date - booking_date)::INT AS lead_time_days,
    min(landed_at) OVER (PARTITION BY reservation_id) AS first_landed_at
FROM parsed_reservations
WHERE reason IS NULL AND reservation_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY reservation_id ORDER BY landed_at DESC, place) = 1
