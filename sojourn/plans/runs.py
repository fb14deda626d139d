"""Run context and result types shared by all jobs."""

from contextlib import AbstractContextManager, nullcontext
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from sojourn import scratch
from sojourn.sources.feeds import Feed, generated_files, has_csv, has_feed, read_feed
from sojourn.sources.tables import CsvTable, KeyedTable, Table

# Curated tables that are not stored as plain Parquet.
CSV_TABLES = ("demand_forecast", "reservations_export", "tourism_stats_clean")
PARTITIONED_TABLES = {"reservations_by_month": ["travel_month"]}
KEYED_TABLES = {
    "client_profiles": ["client_id"],
    "current_bookings": ["reservation_id"],
    "current_weather": ["destination", "date"],
    "landing_monitor": ["landed_day"],
    "monthly_demand": ["destination", "ds"],
    "monthly_sentiment": ["landed_month", "sentiment"],
}


class Published:
    """A job's output table and reports. Reports are written to ``report_folder`` if it is set."""

    def __init__(self, table: Table, report_folder: str | None = None):
        self.table = table
        self.rows = table.read()
        self.report_folder = report_folder
        self.reports: dict[str, DataFrame] = {}

    @cached_property
    def row_count(self) -> int:
        """The number of stored rows."""
        return self.rows.count()

    def with_reports(self, **reports: DataFrame) -> "Published":
        """Attach named reports, writing each in full as CSV if ``report_folder`` is set."""
        for name, report in reports.items():
            self.reports[name] = report
            if self.report_folder:
                csv_table = CsvTable(
                    report.sparkSession, self.report_folder, name, report.schema
                )
                csv_table.publish(report)
                self.reports[name] = csv_table.read()
        return self

    def show(self, report_rows: int = 20) -> None:
        """Print the row count, five sample rows and the first ``report_rows`` of each report."""
        print(f"{self.table.path}: {self.row_count} rows")
        self.rows.show(5, truncate=80)
        for name, report in self.reports.items():
            print(f"{self.report_folder}/{name}" if self.report_folder else name)
            report.show(report_rows, truncate=False)


@dataclass(frozen=True)
class Run:
    """Job context holding the landing and curated paths. Writes are labelled with ``run_id``.

    A run with ``lasting=False`` serves a single query and does not persist reports or dimensions.
    """

    spark: SparkSession
    landing: str
    curated: str
    run_id: str = ""
    lasting: bool = True

    @classmethod
    def in_scratch(cls, spark: SparkSession, landing: str) -> "Run":
        """Create a run that writes to a new scratch directory, leaving curated tables unchanged."""
        return cls(spark, landing, scratch.new_folder(spark), lasting=False)

    def feed(self, feed: Feed) -> DataFrame:
        """Read a raw feed from the landing directory."""
        return read_feed(self.spark, self.landing, feed)

    def columnar_feed(self, feed: Feed) -> AbstractContextManager[DataFrame]:
        """Open a feed for repeated scans, staging CSV in a temporary table to parse it once."""
        df = self.feed(feed)
        is_csv = has_csv(self.spark, self.landing, feed)
        return scratch.temporary_table(df) if is_csv else nullcontext(df)

    def table(self, name: str, schema: StructType | None = None) -> Table:
        """Return the named curated table, configured for its storage format."""
        if name in KEYED_TABLES:
            return KeyedTable(self.spark, self.curated, name, KEYED_TABLES[name])
        table_cls = CsvTable if name in CSV_TABLES else Table
        return table_cls(
            self.spark, self.curated, name, schema, PARTITIONED_TABLES.get(name, ())
        )

    def publish(self, name: str, df: DataFrame) -> Published:
        """Overwrite a curated table."""
        return self._replace(self.table(name, df.schema), df)

    def land(self, feed: Feed, df: DataFrame) -> Published:
        """Overwrite a feed's generated CSV files, leaving files from upstream unchanged."""
        return self._replace(
            generated_files(self.spark, self.landing, feed, df.schema), df
        )

    def published(self, table: Table) -> Published:
        """Wrap the table's current state in a result that reports can be attached to."""
        return Published(
            table, f"{self.curated}/_reports/{table.name}" if self.lasting else None
        )

    def carry_over(self, *dimensions: Feed) -> None:
        """Publish dimension tables from the landing directory so curated queries also use them."""
        for feed in dimensions:
            if self.lasting and has_feed(self.spark, self.landing, feed):
                self.publish(feed.name, self.feed(feed))

    def _replace(self, table: Table, df: DataFrame) -> Published:
        table.publish(df, self.run_id)
        return self.published(table)
