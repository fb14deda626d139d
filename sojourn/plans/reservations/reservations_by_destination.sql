SELECT destination, count(*) AS reservations,
    (row_number() OVER (ORDER BY count(*) DESC, destination))::INT AS list_no
FROM clean_reservations
GROUP BY destination
