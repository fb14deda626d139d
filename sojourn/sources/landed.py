"""File-level access to landed CSV files, for jobs that audit individual files.

Files come from the ``landing_files`` feed if present, otherwise from the four CSV feed directories.
In both cases, a record has ``file_id``, ``feed``, ``landed_at``, the file's ``header``, the parsed
``fields`` and the ``is_header`` and ``stray_quote`` flags. Each file uses the first candidate
separator found in its header, defaulting to the last.
"""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sojourn.functions import csv_text
from sojourn.functions.columns import with_pushdown_barrier
from sojourn.functions.literals import nested_literal, create_literal_df
from sojourn.functions.text import digest
from sojourn.sources import csv_records, feeds, files

CSV_FEEDS = (feeds.RESERVATIONS, feeds.REVIEWS, feeds.WEATHER, feeds.TOURISM_STATS)
_RECORD_COLUMNS = (
    "file_id",
    "feed",
    "landed_at",
    "header",
    "is_header",
    "stray_quote",
    "fields",
)


class StoredFiles:
    """Small CSV files stored inline, one per row. Reading them requires no shuffle."""

    def __init__(self, rows: DataFrame):
        self.rows = rows

    def names(self) -> DataFrame:
        """Return each file's ``file_id``, ``feed``, ``file_name`` and ``landed_at``."""
        return self.rows.select("file_id", "feed", "file_name", "landed_at")

    def fingerprints(self) -> DataFrame:
        """Return the ``names`` columns and a content ``digest`` for each non-empty file."""
        non_empty = self.rows.filter(F.col("csv_text") != "")
        return non_empty.select(
            *self.names().columns, digest(F.col("csv_text")).alias("digest")
        )

    def records(
        self, separators: str, only: str | None = None, but: str = ""
    ) -> DataFrame:
        """Return the records of the feed named by ``only``, or of all feeds except ``but``."""
        text = F.col("csv_text")
        record = F.col("record")
        separator = F.col("separator")
        matches = (
            F.when(csv_text.first_record(text, s).contains(s), s)
            for s in separators[:-1]
        )

        def parse(parser, column):
            return csv_text.apply_with_separator(parser, column, separator, separators)

        return (
            self.rows.filter(F.col("feed") == only if only else F.col("feed") != but)
            .withColumn("separator", F.coalesce(*matches, F.lit(separators[-1])))
            .withColumn("header", parse(csv_text.first_record, text))
            .withColumn("header", parse(csv_text.fields, F.col("header")))
            .select(
                "*",
                F.posexplode(parse(csv_text.records, text)).alias("place", "record"),
            )
            .withColumn("is_header", F.col("place") == 0)
            .withColumn("stray_quote", parse(csv_text.ends_inside_quotes, record))
            .withColumn("fields", with_pushdown_barrier(parse(csv_text.fields, record)))
            .select(*_RECORD_COLUMNS)
        )


class FolderFiles:
    """CSV files of any size, as read by the cleaning jobs. Zero-byte files are ignored."""

    def __init__(self, spark: SparkSession, landing: str):
        self.spark = spark
        paths = ((feed, f"{landing}/{feed.name}") for feed in CSV_FEEDS)
        self.folders = [
            (feed, path) for feed, path in paths if files.exists(spark, path)
        ]
        self.nothing = StoredFiles(
            create_literal_df(spark, [], feeds.LANDING_FILES.columns)
        )

    def names(self) -> DataFrame:
        """Return each file's ``file_id``, ``feed``, ``file_name`` and ``landed_at``."""
        listings = (
            files.list_files(self.spark.read, path, csv_records.CSV_GLOB).select(
                csv_records.file_id(),
                F.lit(feed.name),
                "_metadata.file_name",
                "modificationTime",
            )
            for feed, path in self.folders
        )
        return reduce(DataFrame.union, listings, self.nothing.names())

    def fingerprints(self) -> DataFrame:
        """Return the ``names`` columns and an order-sensitive ``digest`` of each file's lines.

        Lines are hashed first, so the sort handles only hashes rather than the full text.
        """
        if not self.folders:
            return self.nothing.fingerprints()
        lines = csv_records.read_lines(
            self.spark, [path for _, path in self.folders]
        ).select(
            csv_records.file_id(),
            csv_records.line_order().alias("place"),
            F.xxhash64("value").alias("line"),
        )
        line_number = F.row_number().over(
            Window.partitionBy("file_id").orderBy("place")
        )
        hashes = (
            F.bit_xor(F.xxhash64(F.lit(salt), "number", "line")) for salt in (0, 1)
        )
        lines_by_file = lines.withColumn("number", line_number).groupBy("file_id")
        return self.names().join(
            lines_by_file.agg(F.array(*hashes).alias("digest")), "file_id"
        )

    def records(
        self, separators: str, only: str | None = None, but: str = ""
    ) -> DataFrame:
        """Return the records of the feed named by ``only``, or of all feeds except ``but``."""
        selected = [
            (f, path)
            for f, path in self.folders
            if f.name != but and only in (None, f.name)
        ]
        dfs = [self._read(feed, path, separators) for feed, path in selected]
        return reduce(DataFrame.union, dfs or [self.nothing.records(separators)])

    def _read(self, feed: feeds.Feed, path: str, separators: str) -> DataFrame:
        lines = csv_records.read_lines(self.spark, path)
        layouts = csv_records.detect_layouts(self.spark, path, separators)
        header = nested_literal(layouts.headers, "array<array<string>>")[
            F.col("layout")
        ]
        records = csv_records.read_records(lines, layouts)
        return records.withColumns({"feed": F.lit(feed.name), "header": header}).select(
            *_RECORD_COLUMNS
        )


def landed_files(spark: SparkSession, landing: str) -> StoredFiles | FolderFiles:
    """Return a reader for the landed CSV files, using the ``landing_files`` feed if it exists."""
    if feeds.has_feed(spark, landing, feeds.LANDING_FILES):
        return StoredFiles(feeds.read_feed(spark, landing, feeds.LANDING_FILES))
    return FolderFiles(spark, landing)
