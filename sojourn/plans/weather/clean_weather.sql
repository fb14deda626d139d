SELECT try_cast(regexp_extract(weather_date, '^ *(\d{4}-\d\d?-\d\d?)([ T]|$)', 1) AS DATE) AS date,
    temp_max, temp_min, precipitation, destination
FROM weather
WHERE destination <> '' AND temp_max IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY date, destination ORDER BY temp_max, temp_min, precipitation
) = 1
