SELECT provinces AS destination, year, nuitees
FROM parsed_stats_cells
