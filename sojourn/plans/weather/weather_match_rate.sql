SELECT count(temp_max) AS matched, count(*) AS total,
    ((2000 * matched + total) // nullif(2 * total, 0)) / 10 AS match_pct
FROM reservations_weather
