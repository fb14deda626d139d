WITH booked AS (
    SELECT destination, year(travel_date)::INT AS travel_year,
        sum(duration_nights::BIGINT * n_travelers)::BIGINT AS guest_nights
    FROM clean_reservations
    WHERE travel_date IS NOT NULL
    GROUP BY ALL
)
SELECT booked.*, count(DISTINCT official.destination)::INT AS n_provinces,
    avg(nuitees) AS official_nights,
    CASE WHEN official_nights > 0 THEN guest_nights / official_nights END AS booked_ratio
FROM booked
LEFT JOIN tourism_stats_long AS official
    ON trim(lower(strip_accents(split_part(official.destination, '-', 1))), ' ')
        = trim(lower(strip_accents(split_part(booked.destination, '-', 1))), ' ')
GROUP BY booked.destination, travel_year, guest_nights
