SELECT destination, year(travel_date)::INT AS travel_year, count(*) AS reservations,
    count(DISTINCT client_id) AS n_clients, sum(total_price) AS revenue,
    sum(duration_nights::BIGINT * n_travelers)::BIGINT AS guest_nights,
    avg(lead_time_days) AS avg_lead_time, count(temp_max) AS with_weather,
    avg(temp_max) AS avg_temp_max
FROM reservations_weather
GROUP BY ALL
