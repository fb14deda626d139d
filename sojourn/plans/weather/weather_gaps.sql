WITH gaps AS (
    SELECT destination, date + 1 AS gap_start,
        lead(date) OVER (PARTITION BY destination ORDER BY date) - 1 AS gap_end
    FROM clean_weather
    WHERE date IS NOT NULL
    QUALIFY gap_end >= gap_start
)
SELECT gaps.*, (gap_end - gap_start + 1)::INT AS n_days, count(travel_date) AS reservations
FROM gaps
LEFT JOIN clean_reservations AS r
    ON r.destination = gaps.destination AND travel_date BETWEEN gap_start AND gap_end
GROUP BY ALL
