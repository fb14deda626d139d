WITH runs AS (
    SELECT *, unnest(if(landed_at < TIMESTAMPTZ '2026-07-01 00:00:00+00', [1, 2], [2])) AS run_no
    FROM clean_reservations
),
horizons AS (
    SELECT run_no, destination, max(year(travel_date) * 12 + month(travel_date)) AS last_month
    FROM runs
    GROUP BY ALL
    HAVING datediff('month', min(travel_date), max(travel_date)) >= 5
),
published AS (
    SELECT run_no, 'reservations_weather' AS table_name, reservation_id AS key, 0 AS month FROM runs
    UNION SELECT run_no, 'client_segments', client_id, 0 FROM runs
    UNION SELECT run_no, 'demand_forecast', destination, last_month + unnest(range(6)) FROM horizons
),
seen AS (
    SELECT table_name, min(run_no) AS first, max(run_no) AS last
    FROM published
    GROUP BY table_name, key, month
)
SELECT run_no, table_name, count(*) FILTER (run_no BETWEEN first AND last) AS row_count,
    count(*) FILTER (first = run_no) AS added, count(*) FILTER (last < run_no) AS removed
FROM (VALUES (1), (2)) AS numbers(run_no)
CROSS JOIN (VALUES ('reservations_weather'), ('client_segments'), ('demand_forecast')) t(table_name)
LEFT JOIN seen USING (table_name)
GROUP BY ALL
