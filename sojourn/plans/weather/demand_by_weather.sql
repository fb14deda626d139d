SELECT w.destination, (floor(temp_max / 5) * 5)::INT AS temp_band, precipitation > 0 AS is_rainy,
    count(DISTINCT date) AS n_days, count(travel_date) AS arrivals,
    arrivals / n_days AS arrivals_per_day
FROM clean_weather AS w
LEFT JOIN clean_reservations AS r ON r.destination = w.destination AND travel_date = date
WHERE date IS NOT NULL AND isfinite(temp_max)
GROUP BY w.destination, temp_band, is_rainy
