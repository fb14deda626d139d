SELECT client_id, count(reservation_id) AS nb_reservations, avg(total_price) AS avg_spend,
    avg(duration_nights) AS avg_duration, avg(lead_time_days) AS avg_lead_time,
    avg(n_travelers) AS avg_travelers
FROM clean_reservations
GROUP BY client_id
