WITH yearly AS (
    SELECT destination, year, max(nuitees) AS nuitees FROM tourism_stats_long GROUP BY ALL
)
SELECT this.*,
    CASE WHEN prior.nuitees > 0 THEN (this.nuitees::HUGEINT - prior.nuitees) / prior.nuitees END
        AS growth,
    this.nuitees / nullif(sum(this.nuitees) OVER (PARTITION BY this.year), 0) AS national_share,
    CASE WHEN this.nuitees IS NOT NULL
        THEN (rank() OVER (PARTITION BY this.year ORDER BY this.nuitees DESC NULLS LAST))::INT
    END AS year_rank
FROM yearly AS this
LEFT JOIN yearly AS prior
    ON prior.destination = this.destination AND prior.year::INT = this.year::INT - 1
