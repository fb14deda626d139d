-- The curated reservations, without the time of ingestion.
SELECT * EXCLUDE (reason, place), (travel_date - booking_date)::INT AS lead_time_days
FROM parsed_reservations
WHERE reason IS NULL AND place = 1
