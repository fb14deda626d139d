"""Parse landed CSV records from ``sources.landed`` into typed rows.

These readers are meant for feeds with unreliable schemas. Each file is read using its own header,
and malformed records are flagged instead of failing the job.
"""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sojourn.functions.parsing import parse_as, parse_date, parse_double, parse_integer
from sojourn.operators.official_stats import parse_figure

RESERVATION_FIELDS = {
    "reservation_id": "string",
    "client_id": "string",
    "destination": "string",
    "booking_date": "date",
    "travel_date": "date",
    "duration_nights": "int",
    "n_travelers": "int",
    "price_per_night": "double",
    "total_price": "double",
    "nationality": "string",
    "client_age": "int",
}
REVIEW_FIELDS = {"review": "string", "rating": "int"}
WEATHER_FIELDS = {
    "date": "date",
    "temp_max": "double",
    "temp_min": "double",
    "precipitation": "double",
    "destination": "string",
}
YEAR_PATTERN = r"\A\d{4}\z"

# One bit flag per type. A column's inferred type is the first compatible with all of its values.
_INT, _BIGINT, _DOUBLE, _DATE = 1, 2, 4, 8
_TYPE_BITS = {"int": _INT, "bigint": _BIGINT, "double": _DOUBLE, "date": _DATE}


def get_field_by_header(name: str | Column) -> Column:
    """Return the field for the first header that exactly matches ``name``, or null if none does."""
    return F.get("fields", (F.array_position("header", name) - 1).cast("int"))


def read_reservations(records: DataFrame) -> DataFrame:
    """Parse reservations by column position and add a ``malformed`` flag."""
    return _read_by_position(records, RESERVATION_FIELDS)


def read_reviews(records: DataFrame) -> DataFrame:
    """Parse reviews and ratings, keeping the text verbatim, and add a ``malformed`` flag."""
    return _read_by_position(records, REVIEW_FIELDS)


def read_weather(records: DataFrame) -> DataFrame:
    """Parse weather records, resolving columns by name from each file's header."""
    columns = (
        parse_as(get_field_by_header(name), data_type).alias(name)
        for name, data_type in WEATHER_FIELDS.items()
    )
    return _drop_headers(records).select("file_id", *columns)


def read_stats(records: DataFrame) -> DataFrame:
    """Unpivot each file's overnight stays to one row per named province and year column."""
    return (
        _drop_headers(records)
        .select("file_id", "fields", F.posexplode("header").alias("place", "year"))
        .filter((F.col("place") > 0) & F.col("year").rlike(YEAR_PATTERN))
        .select(
            "file_id",
            F.get("fields", 0).alias("destination"),
            "year",
            parse_figure(F.get("fields", "place")).alias("nuitees"),
        )
        .filter(F.col("destination") != "")
    )


def infer_schemas(records: DataFrame) -> DataFrame:
    """Infer the narrowest type compatible with all values, for each column of each file."""
    is_data_row = ~F.col("is_header")
    cell = F.get("fields", "place")
    cells = records.select(
        "*", F.posexplode("header").alias("place", "column_name")
    ).withColumn("value", F.when(is_data_row & (cell != ""), cell))
    column_stats = cells.groupBy("file_id", "feed", "place", "column_name").agg(
        F.bit_and(_compatible_type_mask(F.col("value"))).alias("fits"),
        F.count_if(is_data_row).alias("n_records"),
        F.count("value").alias("n_values"),
    )
    compatible_types = (
        F.when(F.col("fits").bitwiseAND(bit) > 0, name)
        for name, bit in _TYPE_BITS.items()
    )
    return column_stats.select(
        "file_id",
        "feed",
        (F.col("place") + 1).alias("column_no"),
        "column_name",
        F.coalesce(*compatible_types, F.lit("string")).alias("inferred_type"),
        "n_records",
        "n_values",
    )


def _compatible_type_mask(value: Column) -> Column:
    return (
        F.when(value.contains(" "), 0)
        .when(parse_integer(value, "int").isNotNull(), _INT | _BIGINT | _DOUBLE)
        .when(parse_integer(value, "bigint").isNotNull(), _BIGINT | _DOUBLE)
        .when(parse_double(value).isNotNull(), _DOUBLE)
        .when(
            value.rlike(r"\A\d{4}-\d\d-\d\d\z") & parse_date(value).isNotNull(), _DATE
        )
        .when(value.isNotNull(), 0)
    )


def _read_by_position(records: DataFrame, schema: dict[str, str]) -> DataFrame:
    """Parse by position, flagging records with a wrong field count or an unparseable field."""
    raw_fields = {name: F.get("fields", index) for index, name in enumerate(schema)}
    typed = _drop_headers(records).withColumns(
        {
            name: parse_as(raw_fields[name], data_type)
            for name, data_type in schema.items()
        }
    )
    parse_failures = (
        (text != "") & F.col(name).isNull() for name, text in raw_fields.items()
    )
    is_malformed = reduce(or_, parse_failures, F.size("fields") != len(schema))
    return typed.select("file_id", *schema, is_malformed.alias("malformed"))


def _drop_headers(records: DataFrame) -> DataFrame:
    return records.filter(~F.col("is_header"))
