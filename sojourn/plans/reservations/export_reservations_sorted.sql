SELECT row_number() OVER (ORDER BY r.booking_date, reservation_id) AS row_no,
    * EXCLUDE (landed_at, lead_time_days)
    REPLACE (booking_date::VARCHAR AS booking_date, travel_date::VARCHAR AS travel_date)
FROM clean_reservations AS r
