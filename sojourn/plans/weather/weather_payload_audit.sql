SELECT fetch_id, p.destination, status,
    CASE WHEN status = 'ok' THEN count(position)::INT END AS n_days,
    CASE WHEN status = 'ok' THEN (count(date) FILTER (temp_max IS NOT NULL))::INT END
        AS usable_days,
    min(date) AS first_date, max(date) AS last_date
FROM classified_payloads AS p
LEFT JOIN fetched_readings USING (fetch_id)
GROUP BY fetch_id, p.destination, status
