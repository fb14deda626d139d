SELECT client_id,
    coalesce((nb_reservations - avg(nb_reservations) OVER ())
        / nullif(stddev_samp(nb_reservations) OVER (), 0), 0) AS z_reservations,
    coalesce((avg_spend - avg(avg_spend) OVER ())
        / nullif(stddev_samp(avg_spend) OVER (), 0), 0) AS z_spend,
    coalesce((avg_duration - avg(avg_duration) OVER ())
        / nullif(stddev_samp(avg_duration) OVER (), 0), 0) AS z_duration,
    coalesce((avg_lead_time - avg(avg_lead_time) OVER ())
        / nullif(stddev_samp(avg_lead_time) OVER (), 0), 0) AS z_lead_time,
    coalesce((avg_travelers - avg(avg_travelers) OVER ())
        / nullif(stddev_samp(avg_travelers) OVER (), 0), 0) AS z_travelers
FROM client_profiles
WHERE isfinite(avg_spend) AND avg_lead_time IS NOT NULL
