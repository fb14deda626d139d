SELECT destination, is_peak, count(*) AS reservations,
    count(*) FILTER (total_price < list_total_price) AS below_list,
    sum(total_price) AS revenue, sum(list_total_price) AS list_revenue,
    revenue / nullif(list_revenue, 0) AS realization
FROM price_stays
WHERE list_total_price IS NOT NULL AND isfinite(total_price)
GROUP BY destination, is_peak
