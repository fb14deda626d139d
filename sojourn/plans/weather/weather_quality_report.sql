SELECT destination, min(date) AS first_date, max(date) AS last_date, count(date) AS n_days,
    n_days / (last_date - first_date + 1) AS coverage,
    count(*) FILTER (temp_min IS NULL OR precipitation IS NULL) AS incomplete,
    count(*) FILTER (temp_min > temp_max) AS swapped,
    count(*) FILTER (precipitation < 0) AS negative_rain
FROM clean_weather
GROUP BY destination
