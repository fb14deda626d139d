-- Every stored answer with its daily member and its status.
WITH documents AS (
    SELECT *, CASE WHEN json_valid(payload) THEN payload::JSON END AS document
    FROM weather_payloads
),
members AS (
    SELECT *, document -> '$.daily' AS daily,
        daily -> ['time', 'temperature_2m_max', 'temperature_2m_min', 'precipitation_sum']
            AS arrays
    FROM documents
)
SELECT fetch_id, destination, fetched_at, arrays, CASE
    WHEN json_type(document) IS DISTINCT FROM 'OBJECT' THEN 'not_json'
    WHEN json_type(daily) IS DISTINCT FROM 'OBJECT' THEN 'no_daily'
    WHEN len([a FOR a IN arrays IF json_type(a) = 'ARRAY']) < 4
        OR NOT list_has_all(['VARCHAR', 'NULL'], json_type(arrays[1], '$[*]'))
        OR NOT list_has_all(
            ['BIGINT', 'UBIGINT', 'DOUBLE', 'NULL'],
            flatten([json_type(a, '$[*]') FOR a IN arrays[2:4]])
        ) THEN 'bad_array'
    WHEN list_unique([json_array_length(a) FOR a IN arrays]) > 1 THEN 'uneven'
    ELSE 'ok'
END AS status
FROM members
