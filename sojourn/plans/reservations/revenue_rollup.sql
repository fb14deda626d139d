SELECT
    CASE grouping(destination, travel_year, travel_month)
        WHEN 0 THEN 'month' WHEN 1 THEN 'year' WHEN 3 THEN 'destination' ELSE 'all'
    END AS grain,
    destination, travel_year, travel_month, count(*) AS reservations,
    sum(duration_nights)::BIGINT AS nights, sum(total_price) AS revenue,
    revenue / nights AS revenue_per_night
FROM (
    SELECT *, year(travel_date)::INT AS travel_year, month(travel_date)::INT AS travel_month
    FROM clean_reservations
)
GROUP BY ROLLUP (destination, travel_year, travel_month)
HAVING count(*) > 0
