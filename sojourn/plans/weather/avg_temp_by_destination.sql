SELECT destination, avg(temp_max) AS temp_moyenne
FROM reservations_weather
GROUP BY destination
