SELECT date_trunc('month', travel_date)::DATE AS travel_month, count(*) AS reservations,
    sum(total_price) AS revenue,
    count(*) FILTER (landed_at >= TIMESTAMPTZ '2026-07-01 00:00:00+00') AS added
FROM clean_reservations
GROUP BY travel_month
