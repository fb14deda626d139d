SELECT destination, min(ds) AS first_month, max(ds) AS last_month, count(ds)::INT AS n_months,
    (count(*) FILTER (y = 0))::INT AS empty_months, n_months >= 6 AS forecastable,
    CASE WHEN forecastable THEN (last_month + INTERVAL 1 MONTH)::DATE END AS horizon_start,
    CASE WHEN forecastable THEN (last_month + INTERVAL 6 MONTH)::DATE END AS horizon_end
FROM (SELECT DISTINCT destination FROM clean_reservations)
LEFT JOIN monthly_demand USING (destination)
GROUP BY destination
