WITH unknown AS (
    SELECT destination, count(*) AS reservations, sum(total_price) AS revenue
    FROM clean_reservations ANTI JOIN destinations USING (destination)
    GROUP BY destination
)
SELECT unknown.*, CASE WHEN count(known.destination) = 1 THEN min(known.destination) END
    AS suggestion
FROM unknown
LEFT JOIN destinations AS known
    ON trim(lower(strip_accents(split_part(known.destination, '-', 1))), ' ')
        = trim(lower(strip_accents(split_part(unknown.destination, '-', 1))), ' ')
GROUP BY ALL
