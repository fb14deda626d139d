SELECT r.*, temp_max, temp_min, precipitation
FROM clean_reservations AS r
LEFT JOIN clean_weather AS w ON w.destination = r.destination AND w.date = r.travel_date
