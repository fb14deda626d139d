WITH observed AS (
    SELECT destination, month(ds)::INT AS month_no, avg(y) AS avg_demand,
        avg(y) / any_value(series_mean) AS seasonal_index
    FROM (SELECT *, avg(y) OVER (PARTITION BY destination) AS series_mean FROM monthly_demand)
    GROUP BY ALL
),
climate AS (
    SELECT destination, month(date)::INT AS month_no, avg(temp_max) AS avg_temp_max
    FROM clean_weather
    GROUP BY ALL
)
SELECT observed.*, list_contains(peak_months, month_no) AS declared_peak, avg_temp_max
FROM observed
LEFT JOIN destinations USING (destination)
LEFT JOIN climate USING (destination, month_no)
