"""Versioned tables stored as numbered writes that are immutable once committed.

::

    reservations/                       the published snapshot, as plain files for any tool
    _writes/reservations/000009-part/   later appends and in-progress writes
    _superseded/reservations/           writes replaced by later ones

A write is committed only when Spark has created its ``_SUCCESS`` marker. An interrupted job
therefore leaves the previous version readable, and a job can read the table that it overwrites.
Directories are moved but never deleted. Each table must have a single writer at a time.

On storage without atomic directory renames, such as S3, set ``spark.sojourn.moveFolders`` to false.
All writes then stay under ``_writes``.
"""

import math
import re
from collections.abc import Sequence
from itertools import takewhile
from typing import NamedTuple

from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sojourn.operators import key_filters
from sojourn.operators.dedup import keep_first
from sojourn.sources import csv_files, files

MOVE_FOLDERS_KEY = "spark.sojourn.moveFolders"
# Number of appended parts in the same size tier that triggers a compaction.
COMPACTION_FACTOR = 10
# Maximum number of keys to broadcast. Spark's own size estimate is based on compressed files and
# ignores exploded arrays, so it can be far too low.
MAX_BROADCAST_KEYS = 200_000

_LABEL_PATTERN = re.compile(r"[\w.-]*", re.ASCII)
_WRITE_NAME_PATTERN = re.compile(r"(\d{6,})-(full|part|from\d+)(?:-(.+))?")
# Prefix of the empty marker file whose name records which write a published directory holds.
_MARKER_PREFIX = "_WRITE-"


class Write(NamedTuple):
    """One write directory of a table. It supersedes the writes from ``first`` up to ``number``."""

    number: int
    first: int
    label: str
    path: str = ""

    @property
    def full(self) -> bool:
        """Whether this write replaced the whole table."""
        return self.first == 0

    @property
    def name(self) -> str:
        """The write's directory name, except while it is at the published path."""
        kind = {self.number: "part", 0: "full"}.get(self.first, f"from{self.first}")
        return f"{self.number:06d}-{kind}" + (f"-{self.label}" if self.label else "")


class Table:
    """A Parquet table with atomic overwrites and appends.

    Without a ``schema``, it is inferred from the files. A directory written at ``path`` by an
    external tool is read as the table, and is never moved.
    """

    def __init__(
        self,
        spark: SparkSession,
        base_dir: str,
        name: str,
        schema: StructType | None = None,
        partition_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.name = name
        self.path = f"{base_dir}/{name}"
        self._working = f"{base_dir}/_writes/{name}"
        self._superseded = f"{base_dir}/_superseded/{name}"
        self.schema = schema
        self.partition_by = list(partition_by)

    def writes(self) -> list[Write]:
        """Return the active committed writes, oldest first; empty if the table does not exist."""
        committed = self._published() + self._list(self._working, "/_SUCCESS")
        active: list[Write] = []
        for write in sorted(committed, key=lambda write: (-write.number, write.first)):
            if not active or write.number < active[-1].first:
                active.append(write)
        return active[::-1]

    def is_published(self) -> bool:
        """Return whether this library has written the table."""
        return any(write.number for write in self.writes())

    def writes_since(self, offset: int | None) -> tuple[list[Write], bool]:
        """Return the writes to read after write number ``offset``, and a full-refresh flag.

        A full refresh returns all active writes. It is needed when ``offset`` is None, or the table
        has since been overwritten or compacted across that offset.
        """
        writes = self.writes()
        new_writes = [
            write for write in writes if offset is None or write.number > offset
        ]
        full_refresh = offset is None or any(
            write.first <= offset for write in new_writes
        )
        return (writes if full_refresh else new_writes), full_refresh

    def superseded(self) -> list[Write]:
        """Return the writes replaced by later ones, for a retention policy to expire."""
        return self._list(self._superseded) + self._outdated()

    def read(self) -> DataFrame:
        """Read the current snapshot, which stays readable until the table is published again."""
        return self.read_writes(self.writes())

    def read_writes(self, writes: Sequence[Write]) -> DataFrame:
        """Read the rows of the given writes."""
        if not writes:
            raise FileNotFoundError(f"No table has been published at {self.path}.")
        reader = self.spark.read.schema(self.schema) if self.schema else self.spark.read
        return self._load(reader, [write.path for write in writes])

    def read_numbered(self, writes: Sequence[Write], column: str) -> DataFrame:
        """Read the given writes, adding each row's write number as ``column``."""
        relative_path = F.substring_index(
            "_metadata.file_path", "/", -2 - len(self.partition_by)
        )
        number = F.substring_index(relative_path, "-", 1).try_cast("bigint")
        return self.read_writes(writes).withColumn(
            column, F.nvl(number, F.lit(writes[0].number))
        )

    def replace(self, df: DataFrame, label: str = "") -> None:
        """Overwrite the table with ``df``. The label tells later runs what this write covered."""
        self._write(df, Write(self._next_number(), 0, label))

    def add(self, df: DataFrame, label: str = "") -> None:
        """Append ``df`` to the table without modifying existing files."""
        number = self._next_number()
        self._write(df, Write(number, number, label))
        self._fold()

    def publish(self, df: DataFrame, label: str = "") -> None:
        """Overwrite the table and expose its files at ``path`` for external tools."""
        if any(write.number == 0 for write in self._published()):
            raise FileExistsError(
                f"{self.path} was written by another tool and is left alone."
            )
        self.replace(df, label)
        self.expose()

    def expose(self) -> None:
        """Move the latest full write to ``path``. A retry completes an interrupted attempt."""
        latest = self.writes()[0]
        if latest.full and latest.path != self.path and self._may_move():
            files.touch(self.spark, f"{latest.path}/{_MARKER_PREFIX}{latest.name}")
            self._set_aside(self._published())
            files.move(self.spark, latest.path, self.path)

    def compact(self) -> None:
        """Compact the table into a single published write, keeping the latest label."""
        self.publish(self._rebalanced(self.read()), self.writes()[-1].label)

    def _fold(self) -> None:
        """Run tiered compaction on small parts, so n loads need O(log n) directories and rewrites.

        The newest part is excluded, since its label and incremental consumers still depend on it.
        """

        def tier(write: Write) -> int:
            return int(math.log(write.number - write.first + 1.5, COMPACTION_FACTOR))

        while parts := [write for write in self.writes()[:-1] if not write.full]:
            to_compact = list(
                takewhile(lambda write: tier(write) <= tier(parts[-1]), parts[::-1])
            )
            if len(to_compact) < COMPACTION_FACTOR:
                return
            df = self._rebalanced(self.read_writes(to_compact))
            self._write(
                df,
                Write(to_compact[0].number, to_compact[-1].first, to_compact[0].label),
            )

    def _rebalanced(self, df: DataFrame) -> DataFrame:
        return df.hint("rebalance", *self.partition_by) if self.partition_by else df

    def _write(self, df: DataFrame, write: Write) -> None:
        if not _LABEL_PATTERN.fullmatch(write.label):
            raise ValueError(
                f"A label may hold letters, digits, _, . and -, not {write.label!r}."
            )
        if self._may_move():
            self._set_aside(self._outdated())
        writer = df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        self._save(writer, f"{self._working}/{write.name}")

    def _next_number(self) -> int:
        return 1 + max(
            (w.number for w in self._published() + self._list(self._working)), default=0
        )

    def _outdated(self) -> list[Write]:
        active = self.writes()
        inactive = [write for write in self._list(self._working) if write not in active]
        return [
            write for write in inactive if active and write.number <= active[-1].number
        ]

    def _set_aside(self, writes: Sequence[Write]) -> None:
        for write in writes:
            files.move(self.spark, write.path, f"{self._superseded}/{write.name}")

    def _may_move(self) -> bool:
        return self.spark.conf.get(MOVE_FOLDERS_KEY, "true") == "true"

    def _published(self) -> list[Write]:
        markers = files.glob_paths(self.spark, f"{self.path}/{_MARKER_PREFIX}*")
        if not markers and files.exists(self.spark, self.path):
            return [Write(0, 0, "", self.path)]
        return [
            _parse_write_name(marker.rpartition(_MARKER_PREFIX)[2], self.path)
            for marker in markers
        ]

    def _list(self, directory: str, marker: str = "") -> list[Write]:
        paths = (
            p.removesuffix(marker)
            for p in files.glob_paths(self.spark, f"{directory}/[0-9]*{marker}")
        )
        return sorted(
            _parse_write_name(path.rpartition("/")[2], path) for path in paths
        )

    def _save(self, writer: DataFrameWriter, path: str) -> None:
        writer.parquet(path, partitionBy=self.partition_by or None)

    def _load(self, reader: DataFrameReader, paths: list[str]) -> DataFrame:
        # Each write is its own partition root, which partition discovery treats as a conflict.
        reader = reader.option("ignoreInvalidPartitionPaths", "true")
        # Merge schemas, since later loads may have added columns.
        return reader.parquet(*paths, mergeSchema=len(paths) > 1)


class CsvTable(Table):
    """A CSV table for tools outside the cluster: UTF-8, comma-separated, with a header per file."""

    def _save(self, writer: DataFrameWriter, path: str) -> None:
        writer.options(**csv_files.WRITE_OPTIONS).csv(path)

    def _load(self, reader: DataFrameReader, paths: list[str]) -> DataFrame:
        return reader.options(**csv_files.READ_BACK_OPTIONS).csv(
            paths, inferSchema=True
        )


class KeyedTable(Table):
    """A merge-on-read table with one row per key, in which added rows are upserted.

    An upsert writes only the changed rows, one per key. After ``max_parts`` upserts they are
    compacted into a new full write, which keeps reads cheap. Key matching is null-safe.
    """

    def __init__(
        self,
        spark: SparkSession,
        base_dir: str,
        name: str,
        key: Sequence[str],
        max_parts: int = 24,
    ):
        super().__init__(spark, base_dir, name)
        self.key = list(key)
        self.max_parts = max_parts

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        writes = self.writes()
        base_df = self.read_writes(writes[:1])
        if len(writes) == 1:
            return base_df
        updates_df = self.read_numbered(writes[1:], "_write")
        return self._match(base_df, updates_df, "left_anti").unionByName(
            self._latest(updates_df)
        )

    def read_matching(self, lookup_df: DataFrame) -> DataFrame:
        """Return the latest row for each key present in ``lookup_df``."""
        versions_df = self.read_numbered(self.writes(), "_write")
        return self._latest(self._match(versions_df, lookup_df, "left_semi"))

    def _fold(self) -> None:
        if len(self.writes()) > self.max_parts:
            self.compact()

    def _latest(self, versions_df: DataFrame) -> DataFrame:
        return keep_first(versions_df, self.key, ["_write DESC"]).drop("_write")

    def _match(self, df: DataFrame, lookup_df: DataFrame, how: str) -> DataFrame:
        keys_df = lookup_df.select(
            *(F.col(name).alias(f"_{name}") for name in self.key)
        )
        join_condition = [
            F.col(name).eqNullSafe(F.col(f"_{name}")) for name in self.key
        ]
        if keys_df.count() <= MAX_BROADCAST_KEYS:
            return df.join(keys_df, join_condition, how)
        if how == "left_semi":
            cast_keys = (
                F.col(f"_{name}").try_cast(df.schema[name].dataType)
                for name in self.key
            )
            fingerprints_df = keys_df.select(
                key_filters.fingerprint(*cast_keys).alias("mark")
            )
            df, _ = key_filters.split(
                df, key_filters.fingerprint(*self.key), fingerprints_df
            )
        return df.join(keys_df.hint("merge"), join_condition, how)


def _parse_write_name(name: str, path: str) -> Write:
    number, kind, label = _WRITE_NAME_PATTERN.fullmatch(name).groups("")
    first = {"full": 0, "part": number}.get(kind, kind.removeprefix("from"))
    return Write(int(number), int(first), label, path)
