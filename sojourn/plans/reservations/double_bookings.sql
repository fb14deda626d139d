SELECT client_id, destination, travel_date, count(*) AS reservations,
    min(reservation_id) AS first_id, max(reservation_id) AS last_id, sum(total_price) AS revenue,
    count(DISTINCT (duration_nights, n_travelers, total_price)) = 1 AS identical
FROM clean_reservations
WHERE reservation_id IS NOT NULL AND client_id IS NOT NULL AND travel_date IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
