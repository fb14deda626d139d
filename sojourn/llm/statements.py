"""Reference SQL that defines the expected results of two corpus queries independently of Spark."""

from pathlib import Path


def get_sql_statement(name: str) -> str:
    """Load the named SQL statement, ready to run in DuckDB against views of the corpus tables."""
    return Path(__file__).with_name(f"{name}.sql").read_text(encoding="utf-8")
