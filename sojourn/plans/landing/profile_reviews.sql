SELECT unnest([1, 2, 3]) AS column_no,
    unnest(['review', 'rating', 'landed_at']) AS column_name,
    unnest(['string', 'int', 'timestamp']) AS data_type,
    count(*) AS row_count,
    count(*) - unnest([count(nullif(review, '')), count(rating), count(landed_at)]) AS missing_count
FROM reviews
