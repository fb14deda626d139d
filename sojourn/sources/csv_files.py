"""Readers and options for directories of CSV files with header rows.

Quotes are escaped by doubling, backslashes are literal and whitespace is not trimmed.
Spark's defaults differ on all three, and would split or corrupt review text.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sojourn.functions.literals import nested_literal
from sojourn.functions.parsing import empty_as_null
from sojourn.sources import csv_records

FILE_TIME = "_file_time"

WRITE_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}
# The writer emits nulls as empty fields and quotes empty strings. The reader only distinguishes
# them when nullValue is a sentinel that never occurs in the data.
READ_BACK_OPTIONS = {
    "header": "true",
    "escape": '"',
    "multiLine": "true",
    "nullValue": "\0null\0",
}


def read_csv(
    spark: SparkSession,
    path: str | list[str],
    separators: str = ",",
    expected: Sequence[str] = (),
) -> DataFrame:
    """Read files, directories or globs as string columns, resolved by each file's header.

    Files may reorder, omit or add columns; names match case-insensitively. Each file uses the
    first of ``separators`` found in its header. ``FILE_TIME`` holds the file's arrival time.
    A header with none of the ``expected`` columns raises an error, as they would all be null.
    """
    lines = csv_records.read_lines(spark, path)
    layouts = csv_records.detect_layouts(spark, path, separators, expected)
    records = csv_records.read_records(lines, layouts).filter("NOT is_header")
    names = _distinct_names(layouts.headers)
    positions = zip(
        *(_find_column_positions(names, header) for header in layouts.headers)
    )
    columns = []
    for name, indices in zip(names, positions):
        varies = len(set(indices)) > 1
        index = (
            nested_literal(indices, "array<int>")[F.col("layout")]
            if varies
            else indices[0]
        )
        columns.append(empty_as_null(F.get("fields", index)).alias(name))
    return records.select(*columns, F.col("landed_at").alias(FILE_TIME))


def read_inferred(spark: SparkSession, path: str, separator: str = ",") -> DataFrame:
    """Read files with a common header using schema inference, for exploring a new feed."""
    return spark.read.csv(
        path, sep=separator, header=True, escape='"', multiLine=True, inferSchema=True
    )


def _distinct_names(headers: Iterable[Sequence[str]]) -> list[str]:
    """Deduplicate non-empty column names case-insensitively, keeping first-seen order and case."""
    canonical_names: dict[str, str] = {}
    for header in headers:
        for name in filter(None, header):
            canonical_names.setdefault(name.lower(), name)
    return list(canonical_names.values())


def _find_column_positions(names: Sequence[str], header: Sequence[str]) -> list[int]:
    """Return the first index of each name in the header, ignoring case, or -1 if missing."""
    lowered = [name.lower() for name in header]
    return [
        lowered.index(name.lower()) if name.lower() in lowered else -1 for name in names
    ]
