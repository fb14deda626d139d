WITH booked AS (
    SELECT destination, date_trunc('month', travel_date)::DATE AS ds, count(*) AS y
    FROM clean_reservations
    WHERE travel_date IS NOT NULL
    GROUP BY ALL
),
calendar AS (
    SELECT destination, unnest(generate_series(min(ds), max(ds), INTERVAL 1 MONTH))::DATE AS ds
    FROM booked
    GROUP BY destination
)
SELECT destination, ds, coalesce(y, 0) AS y
FROM calendar LEFT JOIN booked USING (destination, ds)
