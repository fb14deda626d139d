"""Helpers for comparing results and building small test inputs."""

import datetime
import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from sojourn.plans.runs import Run
from sojourn.sources import csv_files, feeds

BOOKING = {
    "reservation_id": "RES1",
    "client_id": "CLI1",
    "destination": "Fes",
    "booking_date": "2024-02-20",
    "travel_date": "2024-03-01",
    "duration_nights": 2,
    "n_travelers": 1,
    "price_per_night": 100.0,
    "total_price": 200.0,
    "nationality": "Maroc",
    "client_age": 30,
    "landed_at": datetime.datetime(2024, 2, 21, tzinfo=datetime.UTC),
}


def utc(*parts: int) -> datetime.datetime:
    return datetime.datetime(*parts, tzinfo=datetime.UTC)


def make_bookings(spark: SparkSession, *overrides: dict) -> DataFrame:
    """Build one raw booking row per dict of overrides, starting from a valid booking."""
    rows = [tuple((BOOKING | override).values()) for override in overrides]
    return spark.createDataFrame(rows, feeds.RESERVATIONS.schema)


def write_text(path: Path | str, text: str) -> None:
    """Write a text file without newline translation."""
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    Path(path).write_bytes(text.encode())


def land_csv(run: Run, feed: feeds.Feed, df: DataFrame) -> None:
    """Append rows to a feed's landing directory as CSV files."""
    writer = df.write.mode("append").options(
        **csv_files.WRITE_OPTIONS, sep=feed.separators[0]
    )
    writer.csv(f"{run.landing}/{feed.name}")


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query over the Parquet tables in a directory."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            source = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(source)).create_view(path.stem)
        return connection.sql(sql).arrow().read_all()


def to_tuples(table: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples, with timezone-aware timestamps."""
    arrow = table.toArrow() if isinstance(table, DataFrame) else table
    return list(zip(*(column.to_pylist() for column in arrow.columns)))


def assert_same_rows(
    actual: Iterable[tuple], expected: Iterable[tuple], tolerance: float = 1e-9
):
    """Assert that rows match in any order, with a float tolerance and NaN equal to NaN."""
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        matches = (
            _values_match(a, b, tolerance)
            for a, b in zip(actual_row, expected_row, strict=True)
        )
        assert all(matches), f"{actual_row} instead of {expected_row}"


def assert_matches_sql(result_df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that the schema and rows match a DuckDB query's, ignoring ``ingested_at``."""
    actual = result_df.drop("ingested_at").toArrow()
    expected = run_sql(data_dir, sql)
    assert _column_types(actual) == _column_types(
        expected
    ), f"{_column_types(actual)} instead of {_column_types(expected)}"
    assert_same_rows(to_tuples(actual), to_tuples(expected))


def executed_plan(df: DataFrame) -> str:
    """Run a query and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).partition("[")[0]) for field in table.schema]


def _values_match(a, b, tolerance: float) -> bool:
    if isinstance(a, float) and isinstance(b, float | int):
        both_nan = math.isnan(a) and math.isnan(b)
        return both_nan or math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance)
    return a == b


def _sort_key(row: tuple) -> tuple:
    """Sort by non-float values first, so that floating-point error cannot reorder the rows."""
    exact_keys = [
        repr(value.timestamp() if isinstance(value, datetime.datetime) else value)
        for value in row
        if not isinstance(value, float)
    ]
    float_keys = [
        f"{round(v, 7) + 0.0:.7g}" if isinstance(v, float) else "" for v in row
    ]
    return exact_keys, float_keys
