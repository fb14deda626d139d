"""Schemas and readers for the raw feeds.

In the landing directory, a feed is stored as ``<name>/`` (CSV files with headers or Parquet files,
at any depth), ``<name>.parquet``, or both. Batch and streaming jobs read all of these into the same
typed rows. Dates remain strings until cleaning, so rejected rows can be reported as delivered.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sojourn.functions.columns import quoted
from sojourn.functions.literals import create_literal_df
from sojourn.functions.parsing import parse_whole_number
from sojourn.sources import csv_files, csv_records, files
from sojourn.sources.tables import CsvTable, Table

PARQUET_GLOB = "*.parquet"
_FEED_FILE_GLOB = f"*.{{parquet,{','.join(csv_records.SUFFIXES)}}}"


@dataclass(frozen=True)
class Feed:
    """Definition of a raw input: its declared schema, column aliases and CSV separators."""

    name: str
    columns: dict[str, str]
    aliases: dict[str, str] = field(default_factory=dict)
    separators: str = ","

    @property
    def schema(self) -> str:
        """The declared schema as a DDL string."""
        return ", ".join(
            f"{name} {data_type}" for name, data_type in self.columns.items()
        )


RESERVATIONS = Feed(
    "reservations",
    {
        "reservation_id": "string",
        "client_id": "string",
        "destination": "string",
        "booking_date": "string",
        "travel_date": "string",
        "duration_nights": "int",
        "n_travelers": "int",
        "price_per_night": "double",
        "total_price": "double",
        "nationality": "string",
        "client_age": "int",
        "landed_at": "timestamp",
    },
)
REVIEWS = Feed(
    "reviews", {"review": "string", "rating": "int", "landed_at": "timestamp"}
)
WEATHER = Feed(
    "weather",
    {
        "date": "string",
        "temp_max": "double",
        "temp_min": "double",
        "precipitation": "double",
        "destination": "string",
    },
    aliases={"weather_date": "date"},
)
WEATHER_PAYLOADS = Feed(
    "weather_payloads",
    {
        "fetch_id": "bigint",
        "destination": "string",
        "fetched_at": "timestamp",
        "payload": "string",
    },
)
# Year columns are intentionally undeclared: they pass through, so new years are never dropped.
TOURISM_STATS = Feed("tourism_stats", {"provinces": "string"}, separators=";,")
LANDING_FILES = Feed(
    "landing_files",
    {
        "file_id": "bigint",
        "feed": "string",
        "file_name": "string",
        "landed_at": "timestamp",
        "csv_text": "string",
    },
)
DESTINATIONS = Feed(
    "destinations",
    {
        "destination": "string",
        "weight": "int",
        "base_price": "int",
        "peak_months": "array<int>",
        "latitude": "double",
        "longitude": "double",
    },
)
NATIONALITIES = Feed("nationalities", {"nationality": "string", "weight": "int"})
SENTIMENT_LEXICON = Feed(
    "sentiment_lexicon", {"word": "string", "polarity": "double", "intensity": "double"}
)


def has_feed(spark: SparkSession, landing: str, feed: Feed) -> bool:
    """Return whether the feed exists under ``landing`` as ``<name>/`` or ``<name>.parquet``."""
    return files.exists(spark, f"{landing}/{{{feed.name},{feed.name}.parquet}}")


def has_csv(spark: SparkSession, landing: str, feed: Feed) -> bool:
    """Return whether the feed has any CSV files, which must be reparsed on every read."""
    return files.has_matching_files(
        spark, f"{landing}/{feed.name}", csv_records.CSV_GLOB
    )


def read_feed(spark: SparkSession, landing: str, feed: Feed) -> DataFrame:
    """Read a feed, returning the declared columns followed by any extra columns unchanged.

    Missing columns and values that cannot be cast to the declared type become null. Rows without
    their own ``landed_at`` default to the arrival time of their source file.
    """
    path = f"{landing}/{feed.name}"
    if Table(spark, landing, feed.name).is_published():
        raise ValueError(
            f"{path} is a published table, but this needs the landed feed."
        )
    if not has_feed(spark, landing, feed):
        raise FileNotFoundError(f"No feed has landed at {path}.")
    dfs = []
    if files.exists(spark, f"{path}.parquet"):
        dfs.append(spark.read.parquet(f"{path}.parquet"))
    if files.has_matching_files(spark, path, PARQUET_GLOB):
        dfs.append(read_parquet_folder(spark, path))
    if has_csv(spark, landing, feed):
        dfs.append(_read_csv(spark, path, feed))
    if not dfs and files.has_matching_files(spark, path, "*"):
        raise ValueError(
            f"{path} has files, but none of them is named {_FEED_FILE_GLOB}."
        )
    return _conform_and_union(spark, dfs, feed)


def read_parquet_folder(spark: SparkSession, path: str) -> DataFrame:
    """Read all Parquet files under a directory, including Hive-style partition columns."""
    recursive = not files.exists(spark, f"{path}/*=*/*")
    return spark.read.parquet(
        path, pathGlobFilter=PARQUET_GLOB, recursiveFileLookup=recursive
    )


def generated_files(
    spark: SparkSession, landing: str, feed: Feed, schema: StructType | None = None
) -> CsvTable:
    """Return the CSV table that a job writes and overwrites alongside a feed's delivered files."""
    return CsvTable(spark, f"{landing}/{feed.name}", "generated", schema)


def stream_files(
    spark: SparkSession, landing: str, feed: Feed, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the ``path`` of each feed file as it arrives, oldest first, regardless of file age."""
    reader = spark.readStream.option("maxFileAge", "36500d")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    feed_glob = f"{landing}/{{{feed.name},{feed.name}.parquet}}"
    return files.list_files(reader, feed_glob, _FEED_FILE_GLOB).select("path")


def read_files(spark: SparkSession, feed: Feed, paths: Sequence[str]) -> DataFrame:
    """Read the given files like ``read_feed``, skipping generated files that no longer exist."""
    patterns = map(files.literal, paths)
    existing = [
        path
        for path in patterns
        if "/generated/" not in path or files.exists(spark, path)
    ]
    dfs = []
    if parquet_paths := [path for path in existing if path.endswith(".parquet")]:
        dfs.append(spark.read.parquet(*parquet_paths))
    if csv_paths := [path for path in existing if not path.endswith(".parquet")]:
        dfs.append(_read_csv(spark, csv_paths, feed))
    return _conform_and_union(spark, dfs, feed)


def read_weather_payloads(spark: SparkSession, landing: str) -> DataFrame:
    """Read stored weather API responses from the feed or from one JSON file per response.

    JSON files are named after their destination, e.g. ``Fes.json`` or ``Fes@2026-08-01.json``.
    """
    path = f"{landing}/{WEATHER_PAYLOADS.name}"
    if not files.has_matching_files(spark, path, "*.json"):
        return read_feed(spark, landing, WEATHER_PAYLOADS)
    file_name = F.substring_index("path", "/", -1)
    responses = files.list_files(spark.read, path, "*.json").select(
        F.xxhash64("path").alias("fetch_id"),
        F.regexp_replace(file_name, r"(@.*)?\.json$", "").alias("destination"),
        F.col("modificationTime").alias("fetched_at"),
        F.col("content").cast("string").alias("payload"),
    )
    if files.exists(spark, f"{path}.parquet") or files.has_matching_files(
        spark, path, _FEED_FILE_GLOB
    ):
        return responses.unionByName(read_feed(spark, landing, WEATHER_PAYLOADS), True)
    return responses


def _read_csv(spark: SparkSession, path: str | list[str], feed: Feed) -> DataFrame:
    return csv_files.read_csv(spark, path, feed.separators, list(feed.columns))


def _conform_and_union(
    spark: SparkSession, dfs: Sequence[DataFrame], feed: Feed
) -> DataFrame:
    typed = [_conform_to_schema(df, feed) for df in dfs] or [
        create_literal_df(spark, [], feed.columns)
    ]
    if len(typed) > 1:
        # Normalize year column names: tables use y2019, while files use 2019.
        typed = [
            df.toDF(*(re.sub(r"^y(?=\d{4}$)", "", c) for c in df.columns))
            for df in typed
        ]
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), typed)


def _conform_to_schema(df: DataFrame, feed: Feed) -> DataFrame:
    """Rename, cast and reorder columns to match the feed's declared schema."""
    source_types = dict(df.dtypes)
    from_csv = source_types.pop(csv_files.FILE_TIME, None)
    file_time = csv_files.FILE_TIME if from_csv else "_metadata.file_modification_time"
    source_names = {
        feed.aliases.get(name.lower(), name.lower()): name for name in source_types
    }
    declared_columns = []
    for name, data_type in feed.columns.items():
        source_name = source_names.pop(name, None)
        value = F.col(quoted(source_name)) if source_name else F.lit(None)
        if source_types.get(source_name) != data_type:
            is_string = source_types.get(source_name) == "string"
            value = (
                _cast_from_string(value, data_type)
                if is_string
                else value.try_cast(data_type)
            )
            if name == "landed_at":
                value = F.coalesce(value, file_time)
        declared_columns.append(value.alias(name))
    return df.select(*declared_columns, *map(quoted, source_names.values()))


def _cast_from_string(text: Column, data_type: str) -> Column:
    """Cast a string column to ``data_type``.

    Integers may be formatted as decimals, as some tools do for columns that contain nulls.
    """
    if data_type.startswith("array"):
        return F.from_json(text, data_type)
    if data_type not in ("int", "bigint"):
        return text.try_cast(data_type)
    # Wrapping the large, rarely needed parser in a lambda keeps it out of the per-row generated
    # code, which would otherwise be too large for the JVM to compile.
    from_decimal = F.transform(F.array(text), parse_whole_number)[0]
    return F.coalesce(text.try_cast(data_type), from_decimal.try_cast(data_type))
