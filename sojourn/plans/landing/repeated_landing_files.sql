SELECT file_id, feed, file_name, landed_at,
    first(file_id) OVER copies AS first_file_id, first(landed_at) OVER copies AS first_landed_at
FROM landing_files
WHERE csv_text <> ''
WINDOW copies AS (PARTITION BY feed, csv_text ORDER BY landed_at, file_id)
QUALIFY row_number() OVER copies > 1
