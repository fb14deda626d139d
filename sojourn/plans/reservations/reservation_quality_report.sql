SELECT destination, destination IN (SELECT destination FROM destinations) AS is_known,
    count(*) AS reservations,
    count(*) FILTER (client_id IS NULL) AS missing_client,
    count(*) FILTER (booking_date IS NULL OR travel_date IS NULL) AS missing_date,
    count(*) FILTER (lead_time_days < 0) AS negative_lead,
    count(*) FILTER (client_age < 18 OR client_age > 75) AS odd_age,
    count(*) FILTER (
        isfinite(price_per_night) AND isfinite(total_price) AND abs(
            total_price - price_per_night * duration_nights * (1 + 0.15::DOUBLE * (n_travelers - 1))
        ) > 0.01
    ) AS price_mismatch
FROM clean_reservations
GROUP BY destination
