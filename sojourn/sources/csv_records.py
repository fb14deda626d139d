"""Single-scan record parser for CSV files with headers that tolerates unclosed quotes.

Spark's CSV reader either splits on quoted newlines or lets an unclosed quote consume the rest of
the file. This module reads files as lines and merges them only when a quoted field is properly
closed later. Any other opening quote is flagged as *stray*, and its line becomes its own record.

Each input split of a large file has three parts: the *lead*, whose parsing depends on whether an
earlier split left a quote open; the *body*, which holds complete records either way; and the
*tail*, which starts at a quote that is still open. Only a tail and the leads that follow it are
reassembled in a single task, so the result is independent of split boundaries.
"""

import csv
import re
import sys
from collections import Counter
from collections.abc import Iterator, Sequence
from itertools import chain, groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from sojourn import scratch
from sojourn.functions import csv_text
from sojourn.functions.columns import with_pushdown_barrier
from sojourn.functions.literals import nested_literal
from sojourn.session import fork_session

SUFFIXES = ("csv", "CSV", "csv.gz", "CSV.gz", "csv.bz2", "CSV.bz2")
CSV_GLOB = f"*.{{{','.join(SUFFIXES)}}}"
# A quote that is still open after this many bytes is treated as a stray quote.
MAX_RECORD_BYTES = 64 * 1024 * 1024

_RECORD_SCHEMA = (
    "file_id bigint, landed_at timestamp, layout int, is_header boolean, stray_quote boolean, "
    "record binary"
)
_BLOCK_SCHEMA = (
    "file_id bigint, landed_at timestamp, part bigint, number bigint, opens boolean, "
    "layout int, first_filled int, strays array<boolean>, lines array<binary>"
)
_PARTS = _LEAD, _BODY, _TAIL = range(3)
_ONE_TASK_PER_FILE = {
    "spark.sql.files.maxPartitionBytes": "1t",
    "spark.sql.files.openCostInBytes": "1t",
    "spark.sql.files.maxPartitionNum": str(2**31 - 1),
    "spark.sql.adaptive.enabled": "false",
}

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class CsvLayouts(NamedTuple):
    """Layouts detected from file headers. A layout ID indexes ``headers`` and ``separators``."""

    headers: list[list[str]]
    separators: list[str]
    usual_layout: int
    other_layouts: dict[int, int]
    largest_file: int


def file_id() -> Column:
    """Return the ID of a row's source file, computed as a hash of its path."""
    return F.xxhash64("_metadata.file_path").alias("file_id")


def read_lines(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Recursively read CSV files as lines in a ``value`` column, keeping any trailing CR."""
    reader = spark.read.options(pathGlobFilter=CSV_GLOB, recursiveFileLookup="true")
    return reader.text(path, lineSep="\n")


def line_order() -> Column:
    """Return a sort key for a file's lines. One task reads each split in order, so IDs increase."""
    return F.struct("_metadata.file_block_start", F.monotonically_increasing_id())


def detect_layouts(
    spark: SparkSession,
    path: str | list[str],
    separators: str,
    expected: Sequence[str] = (),
) -> CsvLayouts:
    """Detect each file's header and separator by reading the start of the file on the executors.

    A file uses the first of ``separators`` found in its header, defaulting to the last. A header
    with none of the ``expected`` columns raises an error and is not collected to the driver.
    """
    line = F.col("value")
    lines = (
        read_lines(fork_session(spark, _ONE_TASK_PER_FILE), path)
        .filter(~line.isin("", "\r") & (F.col("_metadata.file_block_start") == 0))
        .select(
            file_id(),
            "_metadata.file_path",
            _splittable_size().alias("file_size"),
            "value",
        )
        .withColumn("value", _strip_trailing_cr(line))
        .withColumn("first", F.monotonically_increasing_id() % 2**33 == 0)
    )
    names = "|".join(map(re.escape, expected))
    seps = re.escape(separators)
    valid = (
        line.rlike(rf'(?i)(\A|[{seps}])"?({names})"?([{seps}]|\z)')
        if expected
        else F.lit(True)
    )
    header = F.when(
        F.col("first") & valid, F.struct(F.xxhash64(line).alias("key"), line)
    )
    observation = Observation()
    observed = lines.observe(
        observation,
        F.min(F.when(F.col("first") & ~valid, F.col("file_path"))).alias("unsound"),
        F.collect_set(header).alias("headers"),
        F.collect_set(F.when(F.col("first"), F.array("file_id", header.key))).alias(
            "files"
        ),
        F.max("file_size").alias("largest"),
    )
    # Each task applies the limit locally, so it stops reading its file early.
    observed.limit(1).select("first").write.format("noop").mode("append").save()
    metrics = observation.get
    if metrics["unsound"]:
        raise ValueError(
            f"The header of {metrics['unsound']} has none of the columns {expected}."
        )

    headers = sorted(metrics["headers"], key=lambda row: (-len(row.value), row.value))
    layout_by_hash = {row.key: index for index, row in enumerate(headers)}
    layout_by_file = {file: layout_by_hash[key] for file, key in metrics["files"]}
    [(default_layout, _)] = Counter(layout_by_file.values() or [0]).most_common(1)
    detected = [
        next((s for s in separators if s in row.value), separators[-1])
        for row in headers
    ]
    return CsvLayouts(
        [
            next(csv.reader([row.value], delimiter=s))
            for row, s in zip(headers, detected)
        ]
        or [[]],
        detected or [separators[-1]],
        default_layout,
        {
            file: layout
            for file, layout in layout_by_file.items()
            if layout != default_layout
        },
        metrics["largest"] or 0,
    )


def read_records(lines: DataFrame, heads: CsvLayouts) -> DataFrame:
    """Parse lines into records with ``fields``, file metadata, ``is_header`` and ``stray_quote``.

    Large files are split across tasks at line boundaries and scanned eagerly by this call.
    Records that cross split boundaries are reassembled, however many splits they span.
    """
    conf = lines.sparkSession._jsparkSession.sessionState().conf()
    split_threshold = min(conf.filesMaxPartitionBytes(), conf.filesOpenCostInBytes())
    if heads.largest_file > split_threshold:
        is_large = _splittable_size() > split_threshold
        small_file_records = _assemble_records(
            _with_split_metadata(lines.filter(~is_large)), heads
        )
        records = small_file_records.union(
            _assemble_across_splits(lines.filter(is_large), heads)
        )
    else:
        records = _assemble_records(_with_split_metadata(lines), heads)

    text = F.col("record").cast("string")
    separator = nested_literal(heads.separators, "array<string>")[F.col("layout")]
    fields = csv_text.apply_with_separator(
        csv_text.fields, F.col("record"), separator, heads.separators
    )
    return (
        records.filter(~text.isin("", "\r"))
        .withColumn("record", _strip_trailing_cr(text))
        .withColumn("fields", with_pushdown_barrier(fields))
        .drop("record")
    )


def _splittable_size() -> Column:
    """Return the size of a row's source file, or 0 for gzip, which is not splittable."""
    return F.when(F.col("_metadata.file_name").endswith(".gz"), 0).otherwise(
        F.col("_metadata.file_size")
    )


def _strip_trailing_cr(line: Column) -> Column:
    return F.when(line.endswith("\r"), F.left(line, F.length(line) - 1)).otherwise(line)


def _with_split_metadata(lines: DataFrame) -> DataFrame:
    split_end = F.col("_metadata.file_block_start") + F.col(
        "_metadata.file_block_length"
    )
    return lines.select(
        file_id(),
        F.col("_metadata.file_block_start").alias("split"),
        (split_end < F.col("_metadata.file_size")).alias("continued"),
        F.col("_metadata.file_modification_time").alias("landed_at"),
        F.col("value").cast("binary").alias("line"),
    )


def _assemble_records(lines: DataFrame, heads: CsvLayouts) -> DataFrame:
    """Assemble records when each ``split`` holds only complete ones. Split 0 has the header."""
    return lines.mapInArrow(lambda batches: _assemble(batches, heads), _RECORD_SCHEMA)


def _assemble_across_splits(lines: DataFrame, heads: CsvLayouts) -> DataFrame:
    """Assemble records across splits, reparsing only lines that may be inside an open quote."""
    splits = _with_split_metadata(lines)
    packed = splits.mapInArrow(
        lambda batches: _pack_blocks(batches, heads), _BLOCK_SCHEMA
    )
    blocks = _materialize_via_shuffle(packed, splits.rdd.getNumPartitions())
    with_runs = blocks.join(
        F.broadcast(scratch.checkpoint(_runs(blocks))), ["file_id", "part"]
    )

    position = F.col("place")
    is_header = (F.col("number") == F.col("header_block")) & (
        position == F.col("first_filled")
    )
    complete_records = (
        with_runs.filter("NOT cut")
        .select("*", F.posexplode("lines").alias("place", "record"))
        .select(
            "file_id",
            "landed_at",
            "layout",
            is_header.eqNullSafe(True).alias("is_header"),
            F.get("strays", position).eqNullSafe(True).alias("stray_quote"),
            "record",
        )
    )
    fragments = (
        with_runs.filter("cut")
        .repartition("file_id", "split")
        .sortWithinPartitions("file_id", "part", "number")
        .selectExpr(
            "file_id",
            "split",
            "false AS continued",
            "landed_at",
            "explode(lines) AS line",
        )
    )
    return complete_records.union(_assemble_records(fragments, heads))


def _materialize_via_shuffle(rows: DataFrame, num_partitions: int) -> DataFrame:
    """Back ``rows`` with shuffle files that all consumers reuse and Spark can rebuild unchanged."""
    spark = rows.sparkSession
    jdf = (
        rows.withColumn("task", F.spark_partition_id())
        .repartitionById(num_partitions, "task")
        ._jdf
    )
    return DataFrame(
        spark._jsparkSession.createDataFrame(jdf.rdd(), jdf.schema()), spark
    )


def _runs(blocks: DataFrame) -> DataFrame:
    """Group each file's parts into runs of complete records, identified by ``split``.

    ``cut`` flags parts that may be inside an open quote. ``header_block`` is the number of the
    block where the header starts, and is set only on the part that contains it.
    """
    part = F.col("part")
    file_window = Window.partitionBy("file_id")

    def last_part_where(condition: Column) -> Column:
        return F.max(F.when(condition, part).otherwise(-1)).over(
            file_window.orderBy("part")
        )

    last_body_part = last_part_where(part % len(_PARTS) == _BODY)
    run_id = F.when(F.col("cut"), -2 - last_body_part).otherwise(
        part - part % len(_PARTS) + 1
    )
    first_block = F.min(F.when(F.col("first_filled") >= 0, F.col("number")))
    non_empty_part = F.when(F.col("first_block").isNotNull(), part)
    header_run_id = F.min_by("run", non_empty_part).over(file_window)
    return (
        blocks.groupBy("file_id", "part")
        .agg(F.bool_or("opens").alias("opens"), first_block.alias("first_block"))
        .withColumn("cut", last_part_where(F.col("opens")) > last_body_part)
        .withColumn("run", run_id)
        .withColumn(
            "split", F.when(F.col("run") == header_run_id, 0).otherwise(F.col("run"))
        )
        .withColumn(
            "header_block",
            F.when(
                part == F.min(non_empty_part).over(file_window), F.col("first_block")
            ),
        )
        .select("file_id", "part", "cut", "split", "header_block")
    )


def _pack_blocks(
    batches: Iterator[pa.RecordBatch], heads: CsvLayouts
) -> Iterator[pa.RecordBatch]:
    """Yield one row per block of lines. A file's blocks are ordered by ``part`` and ``number``."""
    for (file, split, _, landed_at), group in groupby(
        _slice_batches_by_split(batches), _get_split_metadata
    ):
        layout = heads.other_layouts.get(file.as_py(), heads.usual_layout)
        line_batches = (batch["line"] for batch in group)
        blocks = _divide_into_blocks(
            line_batches, heads.separators[layout], split.as_py() == 0
        )
        for block_number, (part, opens_quote, lines, stray_mask) in enumerate(blocks):
            non_empty = (
                i for i, line in enumerate(lines) if line.as_py() not in (b"", b"\r")
            )
            block_key = (
                file,
                landed_at,
                split.as_py() * len(_PARTS) + part,
                block_number,
            )
            values = (
                *block_key,
                opens_quote,
                np.int32(layout),
                np.int32(next(non_empty, -1)),
            )
            flags = pa.array(stray_mask if np.any(stray_mask) else [], pa.bool_())
            lists = (
                pa.ListArray.from_arrays([0, len(items)], items)
                for items in (flags, lines)
            )
            yield pa.record_batch(
                [*(pa.repeat(v, 1) for v in values), *lists],
                _parse_column_names(_BLOCK_SCHEMA),
            )


def _divide_into_blocks(
    batches: Iterator[pa.Array], separator: str, is_first_split: bool
) -> Iterator[tuple[int, bool, pa.Array, Sequence[bool]]]:
    """Yield a split's lines in blocks, each with its part and whether it may leave a quote open.

    Body lines are merged into records and returned with a stray-quote flag per record.
    """
    in_body = is_first_split
    pending = pa.array([], pa.binary())
    for lines in batches:
        if not in_body:
            opens_quote, stays_open, closes_quote = (
                np.asarray(pc.match_substring_regex(lines, p))
                for p in _build_quote_patterns(separator)
            )
            sync_points = np.flatnonzero(~stays_open & ~(closes_quote & opens_quote))
            in_body = len(sync_points) > 0
            lead_end = (
                sync_points[0] + closes_quote[sync_points[0]] if in_body else len(lines)
            )
            yield _LEAD, bool(opens_quote[:lead_end].any()), lines[:lead_end], ()
            lines = lines[lead_end:]
        if in_body:
            lines = pa.concat_arrays([pending, lines])
            records, stray_mask, pending = _join_lines(lines, separator, last=False)
            yield _BODY, False, records, stray_mask
    if len(pending):
        yield _TAIL, True, pending, ()


def _get_split_metadata(part: pa.RecordBatch) -> tuple[pa.Scalar, ...]:
    return tuple(
        part[name][0] for name in ("file_id", "split", "continued", "landed_at")
    )


def _parse_column_names(schema: str) -> list[str]:
    return [column.split()[0] for column in schema.split(", ")]


def _assemble(
    batches: Iterator[pa.RecordBatch], heads: CsvLayouts
) -> Iterator[pa.RecordBatch]:
    for (file, split, continued, landed_at), group in groupby(
        _slice_batches_by_split(batches), _get_split_metadata
    ):
        layout = heads.other_layouts.get(file.as_py(), heads.usual_layout)
        expect_header = split.as_py() == 0
        pending = pa.array([], pa.binary())
        for batch in chain(group, [None]):
            if batch is None and continued.as_py() and len(pending):
                raise ValueError(
                    "The split size was lowered after this read was planned."
                )
            lines = (
                pending if batch is None else pa.concat_arrays([pending, batch["line"]])
            )
            records, stray_mask, pending = _join_lines(
                lines, heads.separators[layout], batch is None
            )
            is_header = np.zeros(len(records), bool)
            for index, record in enumerate(records if expect_header else ()):
                if record.as_py() not in (b"", b"\r"):
                    is_header[index], expect_header = True, False
                    break
            metadata = (
                pa.repeat(v, len(records)) for v in (file, landed_at, np.int32(layout))
            )
            yield pa.record_batch(
                [*metadata, is_header, stray_mask, records],
                _parse_column_names(_RECORD_SCHEMA),
            )


def _slice_batches_by_split(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        changes = np.diff(batch["file_id"].to_numpy()) | np.diff(
            batch["split"].to_numpy()
        )
        offsets = [0, *(np.flatnonzero(changes) + 1), len(batch)]
        yield from (
            batch.slice(start, end - start) for start, end in zip(offsets, offsets[1:])
        )


def _build_quote_patterns(separator: str) -> tuple[str, str, str]:
    """Build regexes for lines that leave a new quote open, keep one open, and close one."""
    sep = re.escape(separator)
    content = r'[^"]*(?:""[^"]*)*'
    unclosed = rf'(?:(?:"{content}")?(?:[^"{sep}][^{sep}]*)?{sep})*"{content}'
    return (
        f"^{unclosed}$",
        f'^{content}(?:"{sep}{unclosed})?$',
        rf'^{content}"(?:{sep}|\r?$)',
    )


def _join_lines(
    lines: pa.Array, separator: str, last: bool
) -> tuple[pa.Array, np.ndarray, pa.Array]:
    """Return complete records, their stray-quote mask and the lines pending further input."""
    open_pattern, *continuations = _build_quote_patterns(separator)
    open_indices = np.flatnonzero(pc.match_substring_regex(lines, open_pattern))
    stray_mask = np.zeros(len(lines), bool)
    if not len(open_indices):
        return lines, stray_mask, lines[:0]

    stays_open, closes_quote = (
        re.compile(pattern.encode()).match for pattern in continuations
    )
    values = lines.to_numpy(zero_copy_only=False)
    keep_mask = np.ones(len(lines), bool)
    cursor, pending_start = 0, len(values)
    for start in open_indices:
        if start < cursor:
            stray_mask[start] = keep_mask[start]
            continue
        cursor = start + 1
        while cursor < len(values) and stays_open(values[cursor]):
            cursor += 1
        if (
            cursor == len(values)
            and not last
            and lines[start:].nbytes < MAX_RECORD_BYTES
        ):
            pending_start = start
            break
        if cursor < len(values) and closes_quote(values[cursor]):
            cursor += 1
            values[start], keep_mask[start + 1 : cursor] = (
                b"\n".join(values[start:cursor]),
                False,
            )
        else:
            stray_mask[start] = True
    keep_mask[pending_start:] = False
    return (
        pa.array(values[keep_mask], pa.binary()),
        stray_mask[keep_mask],
        lines[pending_start:],
    )
