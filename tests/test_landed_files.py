"""Test the whole-file CSV readers against Python's ``csv`` module."""

import csv
import datetime
import io
import re
from collections import Counter
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sojourn.functions import csv_text
from sojourn.operators import landed_files
from sojourn.plans.landing import queries
from tests import awkward_data
from tests.helpers import assert_same_rows, to_tuples, utc, write_text

DECIMAL_PATTERN = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
HEADER = ",".join(landed_files.RESERVATION_FIELDS)

# Synthetic, deliberately malformed files as (feed, CSV text) pairs.
MALFORMED_FILES = [
    ("reservations", ""),
    ("reservations", "\ufeff"),
    ("reservations", "\n\r\n"),
    ("reservations", HEADER),
    (
        "reservations",
        f'\ufeff\r\n{HEADER}\r\nR1,, Fes ,2024-1-2,x, 3 ,2.0,1e2,,"a,b",7,more\r\n \n""',
    ),
    (
        "reviews",
        'Review,Rating\n"say ""hi"",\r\n\nok\\",5\n\n,\nlone\rreturn, 4 \nshort\na,9999999999',
    ),
    ("reviews", '\ufeff"Review","Rating"\r\n"' + 'long ""text"", ' * 8000 + '",1\r\n'),
    ("weather", "temp_max,Date,date,temp_max,\n1,2024-01-01,2024-01-02,2,x\nwarm\n"),
    ("weather", "a,b,c,d,e\n1,3000000000,1,2024-01-01, 1\n-2,4,1e999,2024-02-30,2\n"),
    (
        "tourism_stats",
        '2011;2012;note;20134;2013;2012\n"A;B";1 000;x;5;1,5;7;8\n;1;2\nC\n',
    ),
    ("unknown_feed", "day;x,n\n2024-01-01,\n"),
]


def as_integer(text, bits=32):
    limit = 2 ** (bits - 1)
    is_valid = re.fullmatch(r" *[+-]?[0-9]+ *", text) and -limit <= int(text) < limit
    return int(text) if is_valid else None


def as_double(text):
    return float(text) if re.fullmatch(f" *{DECIMAL_PATTERN} *", text) else None


def as_date(text):
    try:
        return datetime.datetime.strptime(
            re.split("[ T]", text.strip(" "))[0], "%Y-%m-%d"
        ).date()
    except ValueError:
        return None


def parse_stats_value(text):
    compact = "".join(text.split())
    if as_double(compact) is None or Decimal(compact) % 1:
        return None
    return as_integer(str(int(Decimal(compact))), 64)


PARSERS = {
    "string": lambda t: t or None,
    "int": as_integer,
    "double": as_double,
    "date": as_date,
}


def get_field(record, index):
    return record[index] if index is not None and index < len(record) else ""


@pytest.fixture(scope="module", params=["sample", "damaged"])
def data_dir(request, sample_dir, tmp_path_factory):
    if request.param == "sample":
        return sample_dir
    rows = [
        (i, feed, "f.csv", utc(2024, 1, 1), text)
        for i, (feed, text) in enumerate(MALFORMED_FILES)
    ]
    return awkward_data.write(
        tmp_path_factory.mktemp("damaged"), {"landing_files": rows}
    )


def parsed_files(data_dir, feed=None):
    """Yield the ``landing_files`` row, header and data records of each file with a header."""
    for file in pq.read_table(f"{data_dir}/landing_files.parquet").to_pylist():
        separator = ";" if file["feed"] == "tourism_stats" else ","
        # csv.reader treats a bare CR as a record terminator, so mask it while parsing.
        text = re.sub("\r(?!\n)", "\0", file["csv_text"].removeprefix("\ufeff"))
        reader = csv.reader(io.StringIO(text, newline=""), delimiter=separator)
        records = [
            [field.replace("\0", "\r") for field in record]
            for record in reader
            if record
        ]
        if records and feed in (None, file["feed"]):
            yield file, records[0], records[1:]


@pytest.mark.parametrize(
    ("query", "feed", "fields"),
    [
        (
            queries.read_reservation_files,
            "reservations",
            landed_files.RESERVATION_FIELDS,
        ),
        (queries.read_review_files, "reviews", landed_files.REVIEW_FIELDS),
    ],
    ids=["reservations", "reviews"],
)
def test_schema_is_applied_by_position(spark, data_dir, query, feed, fields):
    expected = []
    for file, _, records in parsed_files(data_dir, feed):
        for record in records:
            values = [
                PARSERS[dtype](get_field(record, i))
                for i, dtype in enumerate(fields.values())
            ]
            parse_failed = any(
                text and value is None for text, value in zip(record, values)
            )
            expected.append(
                (file["file_id"], *values, parse_failed or len(record) != len(fields))
            )
    assert_same_rows(to_tuples(query(spark, data_dir)), expected)


def test_weather_files_are_unioned_by_column_name(spark, data_dir):
    expected = []
    for file, header, records in parsed_files(data_dir, "weather"):
        indices = {name: header.index(name) for name in header}
        for record in records:
            fields = landed_files.WEATHER_FIELDS.items()
            values = (
                PARSERS[dtype](get_field(record, indices.get(name)))
                for name, dtype in fields
            )
            expected.append((file["file_id"], *values))
    assert_same_rows(to_tuples(queries.union_weather_files(spark, data_dir)), expected)


def test_stats_year_columns_are_resolved_per_file(spark, data_dir):
    expected = [
        (file["file_id"], record[0], year, parse_stats_value(get_field(record, index)))
        for file, header, records in parsed_files(data_dir, "tourism_stats")
        for record in records
        for index, year in enumerate(header)
        if record[0] and index and re.fullmatch("[0-9]{4}", year)
    ]
    assert_same_rows(to_tuples(queries.read_stats_files(spark, data_dir)), expected)


def test_single_value_widens_inferred_type(spark, data_dir):
    type_checks = {
        "int": lambda text: as_integer(text) is not None,
        "bigint": lambda text: as_integer(text, 64) is not None,
        "double": lambda text: as_double(text) is not None,
        "date": lambda text: str(as_date(text) or "") == text,
    }
    expected = []
    for file, header, records in parsed_files(data_dir):
        for index, name in enumerate(header):
            values = [text for record in records if (text := get_field(record, index))]
            can_infer = values and not any(" " in text for text in values)
            dtype = next(
                (
                    t
                    for t, check in type_checks.items()
                    if can_infer and all(map(check, values))
                ),
                "string",
            )
            column_profile = (index + 1, name, dtype, len(records), len(values))
            expected.append((file["file_id"], file["feed"], *column_profile))
    assert_same_rows(
        to_tuples(queries.infer_landing_schemas(spark, data_dir)), expected
    )


def apply_cleaning_rules(feed, file, row):
    """Return a record's deduplication key, precedence and control value, or None if invalid."""

    def parse_field(name, dtype):
        text = row.get(name, "")
        return (
            parse_stats_value(text)
            if dtype == "int" and as_double(text)
            else PARSERS[dtype](text)
        )

    if feed == "reservations":
        key, *values = (
            parse_field(*field) for field in landed_files.RESERVATION_FIELDS.items()
        )
        is_valid = values[1] and all((values[index] or 0) > 0 for index in (4, 5, 7))
        return (key, [file["landed_at"], *values], values[4]) if is_valid else None
    if feed == "reviews":
        text = row.get("Review", "").strip(" ")
        rating = parse_field("Rating", "int") or 0
        is_valid = len(text) > 10 and 0 < rating < 6
        return (text, [file["landed_at"], rating], rating) if is_valid else None
    if feed == "weather":
        date, *values, destination = (
            parse_field(*field) for field in landed_files.WEATHER_FIELDS.items()
        )
        is_valid = destination and values[0] is not None
        return ((date, destination), values, (values[2] or 0) > 0) if is_valid else None
    year_values = [
        parse_stats_value(text)
        for name, text in row.items()
        if re.fullmatch("[0-9]{4}", name)
    ]
    return (
        (object(), [], len(year_values) - year_values.count(None))
        if row.get("provinces")
        else None
    )


def test_reconciliation_counts_match_reference_for_sample_files(spark, sample_dir):
    counts, deduplicated = Counter(), {}
    for file, header, records in parsed_files(sample_dir):
        for record in records:
            cleaned = apply_cleaning_rules(
                file["feed"], file, dict(reversed(list(zip(header, record))))
            )
            counts[file["file_id"], "n_records"] += 1
            counts[file["file_id"], "n_duplicate" if cleaned else "n_invalid"] += 1
            if cleaned:
                key, precedence, control = cleaned
                entry = (
                    [(value is None, value) for value in precedence],
                    file["file_id"],
                    control,
                )
                deduplicated[file["feed"], key] = min(
                    entry, deduplicated.get((file["feed"], key), entry)
                )
    for _, file_id, control in deduplicated.values():
        deltas = {"n_duplicate": -1, "n_kept": 1, "control_total": control}
        counts.update({(file_id, name): delta for name, delta in deltas.items()})
    reconciliation_df = queries.curate_landed_files(spark, sample_dir)
    rows = reconciliation_df.collect()
    metrics = reconciliation_df.columns[3:]
    assert (
        Counter({(row.file_id, name): row[name] for row in rows for name in metrics})
        == counts
    )


def test_directory_and_table_sources_return_same_rows(spark, data_dir, tmp_path):
    for file in pq.read_table(f"{data_dir}/landing_files.parquet").to_pylist():
        write_text(tmp_path / file["feed"] / f"{file['file_id']}.csv", file["csv_text"])
    for query in (
        queries.read_reservation_files,
        queries.read_review_files,
        queries.read_stats_files,
        queries.union_weather_files,
    ):
        directory_df = query(spark, str(tmp_path)).drop("file_id")
        table_df = query(spark, data_dir).drop("file_id")
        assert_same_rows(to_tuples(directory_df), to_tuples(table_df))


@settings(max_examples=15, deadline=None, database=None)
@given(
    files=st.lists(
        st.lists(
            st.lists(st.text('a ,;"\\\r\né😀', max_size=6), min_size=1, max_size=4),
            max_size=5,
        ),
        min_size=10,
        max_size=30,
    ),
    separator=st.sampled_from(",;"),
)
def test_csv_writer_output_round_trips(spark, files, separator):
    def to_csv(records):
        buffer = io.StringIO()
        csv.writer(buffer, delimiter=separator).writerows(records)
        return buffer.getvalue()

    df = spark.createDataFrame(
        list(enumerate(map(to_csv, files))), "place int, text string"
    )
    records = csv_text.records(F.col("text"), separator)
    parsed = F.transform(records, lambda record: csv_text.fields(record, separator))
    assert [row[0] for row in df.orderBy("place").select(parsed).collect()] == files
