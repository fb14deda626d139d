SELECT destination, date, temp_max, temp_min, precipitation, fetch_id
FROM (SELECT * FROM clean_weather UNION ALL BY NAME SELECT * FROM fetched_readings)
WHERE date IS NOT NULL AND temp_max IS NOT NULL AND destination <> ''
QUALIFY row_number() OVER (
    PARTITION BY destination, date ORDER BY fetched_at DESC NULLS LAST, fetch_id DESC, position DESC
) = 1
