-- One row per year cell of every named line, with its text less white space and its integer.
WITH cells AS (
    SELECT line_no, provinces, unnest(range(2012, 2021))::VARCHAR AS year,
        unnest([y2012, y2013, y2014, y2015, y2016, y2017, y2018, y2019, y2020]) AS cell
    FROM (SELECT *, row_number() OVER () AS line_no FROM tourism_stats WHERE provinces <> '')
),
numbers AS (
    SELECT *, regexp_replace(coalesce(cell, ''), '[\s\v\x{85}\p{Z}]', '', 'g') AS compact,
        CASE WHEN regexp_full_match(compact, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
            THEN try_cast(compact AS DECIMAL(38, 18))
        END AS exact
    FROM cells
)
SELECT line_no, provinces, year, compact,
    CASE WHEN exact = trunc(exact) THEN try_cast(exact AS BIGINT) END AS nuitees
FROM numbers
