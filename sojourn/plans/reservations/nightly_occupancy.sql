SELECT destination, travel_date + night_no::INT AS night, count(*) AS stays,
    sum(n_travelers)::BIGINT AS guests, count(*) FILTER (night_no = 0) AS arrivals,
    sum(total_price / duration_nights) AS revenue
FROM (
    SELECT *, unnest(range(duration_nights)) AS night_no
    FROM clean_reservations
    WHERE travel_date IS NOT NULL
)
GROUP BY destination, night
