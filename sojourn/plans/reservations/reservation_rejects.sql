SELECT reservation_id, client_id, destination, duration_nights, n_travelers, total_price,
    landed_at, coalesce(reason, 'duplicate') AS reason
FROM parsed_reservations
WHERE reason IS NOT NULL OR place > 1
