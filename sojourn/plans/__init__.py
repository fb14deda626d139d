"""What users run, one package per subject.

``jobs`` read a landing folder and publish tables in a curated folder. ``queries`` take a session
and a data folder and return a DataFrame. The ``.sql`` files beside them state the same results
independently, for DuckDB, and the tests compare the two.
"""
