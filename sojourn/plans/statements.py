"""Reference SQL statements that define the expected query results independently of Spark."""

import re
from pathlib import Path

_SOURCE = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")


def statement_files() -> dict[str, Path]:
    """Map each statement name to its SQL file."""
    return {path.stem: path for path in sorted(Path(__file__).parent.glob("*/*.sql"))}


def statement(name: str) -> str:
    """Load a statement with its dependencies, ready to run in DuckDB over raw table views."""
    return prepend_dependency_ctes(statement_files()[name].read_text(encoding="utf-8"))


def prepend_dependency_ctes(sql: str) -> str:
    """Prepend the statements that ``sql`` depends on as common table expressions (CTEs)."""
    files = statement_files()
    dependencies: dict[str, str] = {}

    def collect_dependencies(query: str) -> None:
        for name in _SOURCE.findall(query):
            if name in files and name not in dependencies:
                body = files[name].read_text(encoding="utf-8")
                collect_dependencies(body)
                dependencies[name] = body

    collect_dependencies(sql)
    ctes = ",\n".join(f"{name} AS (\n{body})" for name, body in dependencies.items())
    return f"WITH {ctes}\nSELECT * FROM (\n{sql})" if dependencies else sql
