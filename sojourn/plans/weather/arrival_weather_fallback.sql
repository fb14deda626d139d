SELECT reservation_id, r.destination, travel_date, w.date AS weather_date,
    (travel_date - w.date)::INT AS age_days, temp_max, temp_min, precipitation
FROM clean_reservations AS r
LEFT JOIN clean_weather AS w
    ON w.destination = r.destination AND w.date BETWEEN travel_date - 7 AND travel_date
QUALIFY row_number() OVER (PARTITION BY reservation_id ORDER BY w.date DESC) = 1
