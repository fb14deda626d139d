SELECT provinces,
    max(nuitees) FILTER (year = '2012') AS y2012,
    max(nuitees) FILTER (year = '2013') AS y2013,
    max(nuitees) FILTER (year = '2014') AS y2014,
    max(nuitees) FILTER (year = '2015') AS y2015,
    max(nuitees) FILTER (year = '2016') AS y2016,
    max(nuitees) FILTER (year = '2017') AS y2017,
    max(nuitees) FILTER (year = '2018') AS y2018,
    max(nuitees) FILTER (year = '2019') AS y2019,
    max(nuitees) FILTER (year = '2020') AS y2020
FROM parsed_stats_cells
GROUP BY line_no, provinces
