WITH visits AS (
    SELECT *, count(*) OVER (PARTITION BY destination) AS clients
    FROM (SELECT DISTINCT client_id, destination FROM clean_reservations WHERE client_id NOT NULL)
),
likeness AS (
    SELECT a.destination AS based_on, b.destination, count(*) AS shared_clients,
        count(*) / (a.clients + b.clients - count(*)) AS score
    FROM visits a JOIN visits b USING (client_id)
    GROUP BY a.destination, b.destination, a.clients, b.clients
),
candidates AS (
    SELECT * FROM (SELECT client_id, l.* FROM visits v JOIN likeness l ON v.destination = based_on)
    ANTI JOIN visits USING (client_id, destination)
    QUALIFY 1 = row_number() OVER (
        PARTITION BY client_id, destination ORDER BY score DESC, based_on
    )
)
SELECT client_id,
    (row_number() OVER (PARTITION BY client_id ORDER BY score DESC, destination))::INT
        AS suggestion_no,
    destination, score, based_on, shared_clients
FROM candidates
QUALIFY suggestion_no <= 3
