WITH pace AS (
    SELECT destination, ds, days_before,
        count(*) FILTER (booking_date <= ds - days_before) AS on_books, count(*) AS final_count
    FROM (
        SELECT *, date_trunc('month', travel_date)::DATE AS ds,
            unnest([0, 7, 30, 60, 90, 180]) AS days_before
        FROM clean_reservations
        WHERE booking_date IS NOT NULL AND travel_date IS NOT NULL
    )
    GROUP BY destination, ds, days_before
)
SELECT pace.*, earlier.on_books AS on_books_last_year
FROM pace
LEFT JOIN pace AS earlier
    ON earlier.destination = pace.destination
    AND earlier.days_before = pace.days_before
    AND earlier.ds = pace.ds - INTERVAL 12 MONTH
