WITH markets AS (
    SELECT destination, year(travel_date)::INT AS travel_year, nationality,
        count(*) AS reservations, sum(total_price) AS revenue
    FROM clean_reservations
    WHERE travel_date IS NOT NULL AND nationality IS NOT NULL
    GROUP BY ALL
)
SELECT destination, travel_year,
    (row_number() OVER (same_year ORDER BY reservations DESC, nationality))::INT AS market_rank,
    nationality, reservations, revenue,
    reservations / sum(reservations) OVER same_year AS market_share
FROM markets
WINDOW same_year AS (PARTITION BY destination, travel_year)
QUALIFY market_rank <= 3
