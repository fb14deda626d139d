"""Exact substring deduplication: remove byte sequences that occur in an earlier document.

Repeats are suffix array intervals whose suffixes share a long prefix. The suffix array is built by
merging the Burrows-Wheeler transforms of shards. A single global merge would shuffle the entire
corpus on every pass, so Spark first partitions the corpus into independent merges:

1. Deduplicate identical texts and split the distinct texts into chunks of bounded size.
2. Assign each window a partition key (``home``) that depends only on its bytes: one location where
   its anchor occurs. This co-locates identical windows and keeps repeated passages together.
   Windows whose anchor occurs only once cannot repeat and are skipped.
3. Very frequent anchors would cause skew, so partition their windows by full content instead and
   deduplicate identical chunks before sending them to the merge.
4. In each task, pack key groups into blocks, then transform and merge each block's shards.

Hashes are used only for partitioning. Collisions affect performance but not correctness.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sojourn.llm import bwt, texts
from sojourn.llm.anchors import find_anchor_runs
from sojourn.llm.frames import join_results, merge_ranges, collect_spans
from sojourn.llm.workspace import Workspace, materialize
from sojourn.operators.joins import skew_aware_left_join

# Windows per text chunk, per chunk with a skewed anchor, and per partition key.
_TEXT_PIECE = 1 << 14
_CROWDED_PIECE = 1 << 7
_HOME = 1 << 10
_SHARDS_PER_BLOCK = 4
_MAX_SYMBOL_WIDTH = 5


def remove_repeats(
    docs: DataFrame, min_bytes: int = 50, shard_bytes: int = 1 << 14, crowded: int = 256
) -> DataFrame:
    """Remove substrings of at least ``min_bytes`` bytes that occur in a document with a smaller id.

    Adds ``removed``, the maximal byte ranges removed from the UTF-8 text, and ``kept``, the
    remaining bytes. ``kept`` is binary because a range boundary can split a multibyte character.
    Duplicates are detected against the original input. Substrings repeated only within a document,
    or among rows with the same id, are retained. Rows with a null id are neither modified nor
    matched against. Null, empty and short texts have nothing removed.

    ``crowded`` is the occurrence count above which an anchor is treated as skewed and split. It
    and ``shard_bytes`` limit memory use per merge and do not affect the result.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be at least 1.")
    with Workspace(docs.sparkSession) as workspace:
        chunks = workspace.store(
            _split_into_chunks(_distinct_texts(docs, min_bytes), _TEXT_PIECE, min_bytes)
        )
        by_anchor = _partition_by_anchor(
            chunks, min_bytes, (min_bytes + 1) // 2, workspace, crowded
        )
        skewed = _split_into_chunks(
            by_anchor.filter("home IS NULL"), _CROWDED_PIECE, min_bytes
        )
        by_content = _partition_by_anchor(
            workspace.store(skewed), min_bytes, min_bytes, workspace
        )
        originals, duplicate_ranges = _split_exact_duplicates(by_content)
        candidates = by_anchor.filter("home IS NOT NULL").unionByName(originals)
        ranges = _find_repeated_ranges(candidates, min_bytes, shard_bytes).unionByName(
            duplicate_ranges
        )
        first_ids = chunks.filter("origin = 0").select(
            "digest", F.col("doc_id").alias("first_id")
        )
        results = materialize(
            first_ids.join(collect_spans(ranges, "digest"), "digest", "left")
        )

    def build_output_columns(result: Column) -> dict[str, Column]:
        full_span = F.array(
            F.struct(F.lit(0).alias("start"), F.octet_length("text").alias("end"))
        )
        spans = F.coalesce(result.spans, F.array())
        return {
            "removed": F.when(F.col("doc_id") > result.first_id, full_span).otherwise(
                spans
            )
        }

    remove_ranges_udf = F.udf(_remove_byte_ranges, "binary", useArrow=True)
    annotated = join_results(docs, texts.text_digest(), results, build_output_columns)
    return annotated.withColumn(
        "kept", remove_ranges_udf(texts.text().cast("binary"), *_span_bounds("removed"))
    )


def _distinct_texts(docs: DataFrame, window_bytes: int) -> DataFrame:
    return (
        docs.filter(
            F.col("doc_id").isNotNull() & (F.octet_length("text") >= window_bytes)
        )
        .select(
            texts.text_digest().alias("digest"), F.col("doc_id").cast("bigint"), "text"
        )
        .groupBy("digest")
        .agg(
            F.min("doc_id").alias("doc_id"),
            F.first("text").cast("binary").alias("bytes"),
        )
        .withColumn("origin", F.lit(0))
    )


def _split_into_chunks(df: DataFrame, max_windows: int, window_bytes: int) -> DataFrame:
    """Split into chunks of up to ``max_windows`` windows, overlapping just enough to cover all."""
    starts = F.explode(
        F.sequence(F.lit(0), F.length("bytes") - window_bytes, F.lit(max_windows))
    )
    chunks = df.withColumn("start", starts).withColumn(
        "end", F.col("start") + max_windows
    )
    return chunks.select(
        F.monotonically_increasing_id().alias("piece_id"), *_slice_columns(window_bytes)
    )


def _slice_columns(window_bytes: int) -> list[Column]:
    """Return the columns for the slice of a chunk covering the windows in [``start``, ``end``)."""
    start = F.col("start")
    length = F.col("end") - F.col("start") + window_bytes - 1
    return [
        F.col("digest"),
        F.col("doc_id"),
        (F.col("origin") + start).alias("origin"),
        F.substring("bytes", start + 1, length).alias("bytes"),
    ]


def _partition_by_anchor(
    chunks: DataFrame,
    window_bytes: int,
    anchor_bytes: int,
    workspace: Workspace,
    crowded: int | None = None,
) -> DataFrame:
    """Return chunk slices with recurring anchors, keyed by ``home`` (null for skewed anchors)."""
    runs = find_anchor_runs(chunks, window_bytes, anchor_bytes)
    location = F.shiftright(F.xxhash64("piece_id"), 1) + F.floor(F.col("start") / _HOME)
    # A run is longer than a window only in periodic text, where its anchor occurs many times.
    occurrences = F.ceil((F.col("end") - F.col("start")) / window_bytes)
    anchors = runs.groupBy("anchor").agg(
        F.min(location).alias("home"), F.sum(occurrences).alias("n")
    )
    if crowded is not None:
        anchors = anchors.withColumn(
            "home", F.when(F.col("n") <= crowded, F.col("home"))
        )
    recurring = workspace.store(anchors.filter("n > 1").drop("n"))
    # This is the largest shuffle, so pack each run's start and end into a single integer.
    packed_runs = runs.selectExpr("anchor", "piece_id", "start << 16 | end AS ends")
    keyed_runs = packed_runs.join(recurring, "anchor").selectExpr(
        "piece_id", "home", "ends >> 16 AS start", "ends & 65535 AS end"
    )
    merged_runs = workspace.store(merge_ranges(keyed_runs, ["piece_id", "home"]))
    return workspace.store(
        chunks.join(merged_runs, "piece_id").select(
            "home", *_slice_columns(window_bytes)
        )
    )


def _split_exact_duplicates(chunks: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return chunks from the earliest document containing them, and ranges of later duplicates."""
    first_ids = chunks.groupBy("bytes").agg(F.min("doc_id").alias("first_id"))
    joined = skew_aware_left_join(chunks, first_ids, ["bytes"])
    duplicate_ranges = joined.filter("doc_id > first_id").selectExpr(
        "digest", "origin AS start", "origin + length(bytes) AS end"
    )
    return joined.filter("doc_id = first_id").drop("first_id"), duplicate_ranges


def _find_repeated_ranges(
    chunks: DataFrame, window_bytes: int, shard_bytes: int
) -> DataFrame:
    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _iter_blocks(batches, _SHARDS_PER_BLOCK * shard_bytes):
            yield _find_block_repeats(block, window_bytes, shard_bytes)

    partitioned = chunks.repartition("home").sortWithinPartitions("home")
    return partitioned.mapInArrow(search_partition, "digest binary, start int, end int")


def _iter_blocks(
    batches: Iterator[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch chunks sorted by ``home`` to about ``block_bytes``, without splitting a key group."""
    remainder: list[pa.RecordBatch] = []
    for batch in batches:
        chunks = pa.concat_batches([*remainder, batch])
        group_ends = np.flatnonzero(np.diff(chunks["home"].to_numpy()))
        block_ids = (
            np.cumsum(pc.binary_length(chunks["bytes"]))[group_ends] // block_bytes
        )
        boundaries = [0, *(group_ends[np.diff(block_ids, prepend=0) > 0] + 1)]
        yield from (chunks[start:end] for start, end in pairwise(boundaries))
        remainder = [chunks[boundaries[-1] :]]
    yield from remainder


def _find_block_repeats(
    chunks: pa.RecordBatch, window_bytes: int, shard_bytes: int
) -> pa.RecordBatch:
    """Find the text byte ranges in a block that also occur in a chunk from an earlier document."""
    lengths = pc.binary_length(chunks["bytes"]).to_numpy()
    ends = np.cumsum(lengths)
    data = np.frombuffer(
        b"".join(chunks["bytes"].to_numpy(zero_copy_only=False)), np.uint8
    )
    shards = np.split(data, ends[:-1][np.diff((ends - lengths) // shard_bytes) > 0])
    width = max(
        width for width in range(1, _MAX_SYMBOL_WIDTH + 1) if window_bytes % width == 0
    )
    depth = window_bytes // width
    suffixes, lcp = bwt.merge(
        [bwt.transform(shard, depth, width) for shard in shards], depth
    )

    chunk_idx = np.repeat(np.arange(len(chunks)), lengths)
    in_bounds = (np.arange(len(data)) + window_bytes <= ends[chunk_idx])[suffixes]
    doc_ids = chunks["doc_id"].to_numpy()[chunk_idx[suffixes]]
    is_interval_start = lcp < depth
    candidate_ids = np.where(in_bounds, doc_ids, np.iinfo(np.int64).max)
    first_ids = np.minimum.reduceat(candidate_ids, np.flatnonzero(is_interval_start))[
        np.cumsum(is_interval_start) - 1
    ]
    is_duplicate = np.zeros(len(data), bool)
    is_duplicate[suffixes] = in_bounds & (doc_ids > first_ids)

    continues_run = (
        is_duplicate[1:] & is_duplicate[:-1] & (chunk_idx[1:] == chunk_idx[:-1])
    )
    run_starts = np.flatnonzero(is_duplicate & ~np.append(False, continues_run))
    run_ends = np.flatnonzero(is_duplicate & ~np.append(continues_run, False))
    offsets = (chunks["origin"].to_numpy() - ends + lengths)[chunk_idx[run_starts]]
    return pa.record_batch(
        {
            "digest": chunks["digest"].take(chunk_idx[run_starts]),
            "start": (run_starts + offsets).astype(np.int32),
            "end": (run_ends + offsets + window_bytes).astype(np.int32),
        }
    )


def _span_bounds(spans_col: str) -> tuple[Column, Column]:
    return F.col(spans_col).start, F.col(spans_col).end


def _remove_byte_ranges(data: bytes, starts: list[int], ends: list[int]) -> bytes:
    return b"".join(
        data[low:high] for low, high in zip([0, *ends], [*starts, len(data)])
    )
