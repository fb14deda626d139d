WITH books AS (
    SELECT destination, booking_date, date_trunc('month', travel_date)::DATE AS month,
        max(timezone('UTC', landed_at)::DATE) OVER () AS today,
        datediff('month', today, travel_date) AS ahead
    FROM clean_reservations
    QUALIFY booking_date <= today
),
held AS (
    SELECT destination, month AS ds, count(*) AS n
    FROM books
    WHERE ahead BETWEEN 1 AND 6
    GROUP BY ALL
),
gained AS (
    SELECT destination, (month + INTERVAL 1 YEAR)::DATE AS ds, count(*) AS n
    FROM books
    WHERE ahead + 12 BETWEEN 1 AND 6 AND booking_date > today - INTERVAL 1 YEAR
    GROUP BY ALL
)
SELECT destination, ds, coalesce(held.n, 0) AS on_books, coalesce(gained.n, 0) AS pickup,
    on_books + pickup AS yhat
FROM held FULL JOIN gained USING (destination, ds)
