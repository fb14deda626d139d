SELECT date, temp_max, temp_min, precipitation, destination
FROM fetched_readings
