SELECT provinces,
    coalesce(string_agg(year, ',' ORDER BY year) FILTER (compact = ''), '') AS empty_years,
    coalesce(string_agg(year, ',' ORDER BY year) FILTER (compact <> ''), '') AS bad_years
FROM parsed_stats_cells
WHERE nuitees IS NULL
GROUP BY line_no, provinces
