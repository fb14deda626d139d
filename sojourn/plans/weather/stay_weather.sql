SELECT reservation_id, duration_nights, count(w.date)::INT AS weather_days,
    avg(temp_max) AS avg_temp_max, min(temp_min) AS lowest_temp_min,
    sum(precipitation) AS total_precipitation,
    (count(*) FILTER (precipitation > 0))::INT AS rainy_days
FROM clean_reservations AS r
LEFT JOIN clean_weather AS w
    ON w.destination = r.destination AND w.date - travel_date BETWEEN 0 AND duration_nights - 1
GROUP BY reservation_id, duration_nights
