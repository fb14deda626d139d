WITH bookings AS (
    SELECT *,
        date_trunc('month', min(booking_date) OVER (PARTITION BY client_id))::DATE AS cohort_month
    FROM clean_reservations
    WHERE client_id IS NOT NULL AND booking_date IS NOT NULL
),
cohorts AS (
    SELECT cohort_month, count(DISTINCT client_id) AS cohort_size FROM bookings GROUP BY ALL
)
SELECT cohort_month, date_diff('month', cohort_month, booking_date)::INT AS months_since,
    cohort_size, count(DISTINCT client_id) AS active_clients, count(*) AS reservations,
    sum(total_price) AS revenue, active_clients / cohort_size AS retention
FROM bookings JOIN cohorts USING (cohort_month)
GROUP BY cohort_month, months_since, cohort_size
