SELECT reservation_id, destination, total_price, is_peak, nightly::DOUBLE AS list_price_per_night,
    round(nightly * duration_nights * (1 + 0.15 * (n_travelers - 1)), 2)::DOUBLE AS list_total_price
FROM (
    SELECT *, list_contains(peak_months, month(travel_date)) AS is_peak,
        base_price::DECIMAL(30, 0) * CASE is_peak WHEN true THEN 1.5 WHEN false THEN 0.5 END
            AS nightly
    FROM clean_reservations LEFT JOIN destinations USING (destination)
)
