-- One row per array position of every sound answer.
SELECT try_cast(regexp_extract(day, '^ *(\d{4}-\d\d?-\d\d?)([ T]|$)', 1) AS DATE) AS date,
    * EXCLUDE (day)
FROM (
    SELECT unnest(arrays[1] ->> '$[*]') AS day,
        unnest(try_cast(arrays[2] AS DOUBLE[])) AS temp_max,
        unnest(try_cast(arrays[3] AS DOUBLE[])) AS temp_min,
        unnest(try_cast(arrays[4] AS DOUBLE[])) AS precipitation,
        destination, fetch_id, fetched_at,
        generate_subscripts(arrays[1] ->> '$[*]', 1) AS position
    FROM classified_payloads
    WHERE status = 'ok'
)
