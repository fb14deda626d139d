"""Compute anchors of byte windows: the minimum hash of a window's fixed-length substrings.

Identical windows have the same anchor, and adjacent windows usually share one, so a corpus has far
fewer anchors than bytes. See Schleimer, Wilkerson and Aiken, "Winnowing", SIGMOD 2003.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Number of windows hashed per chunk, sized so that the arrays fit in the CPU cache.
_CHUNK_SIZE = 1 << 16


def find_anchor_runs(
    pieces_df: DataFrame, window_bytes: int, anchor_bytes: int
) -> DataFrame:
    """Find the ranges of window start offsets that share an anchor in each piece's ``bytes``."""

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _find_batch_runs(batch, window_bytes, anchor_bytes)

    schema = "anchor bigint, piece_id bigint, start int, end int"
    return pieces_df.select("piece_id", "bytes").mapInArrow(process_batches, schema)


def _find_batch_runs(
    batch: pa.RecordBatch, window_bytes: int, anchor_bytes: int
) -> Iterator[pa.RecordBatch]:
    piece_ids = batch["piece_id"].to_numpy()
    values = batch["bytes"].cast(pa.large_binary())
    _, offset_buffer, data = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(values) + 1, 8 * values.offset)
    for chunk_start in range(offsets[0], offsets[-1] - window_bytes + 1, _CHUNK_SIZE):
        chunk_end = min(chunk_start + _CHUNK_SIZE, offsets[-1] - window_bytes + 1)
        hashes = _hash_windows(
            data[chunk_start : chunk_end + window_bytes - 1].to_pybytes(), anchor_bytes
        )
        anchors = _sliding_minimum(hashes, window_bytes - anchor_bytes + 1)
        is_run_start = np.append(True, anchors[1:] != anchors[:-1])
        is_run_start[
            offsets[slice(*np.searchsorted(offsets, [chunk_start, chunk_end]))]
            - chunk_start
        ] = True
        starts = chunk_start + np.flatnonzero(is_run_start)
        row_indices = np.searchsorted(offsets, starts, "right") - 1
        ends = np.minimum(
            np.append(starts[1:], chunk_end),
            offsets[row_indices + 1] - window_bytes + 1,
        )
        columns = {
            "anchor": anchors[starts - chunk_start].view(np.int64),
            "piece_id": piece_ids[row_indices],
            "start": (starts - offsets[row_indices]).astype(np.int32),
            "end": (ends - offsets[row_indices]).astype(np.int32),
        }
        yield pa.record_batch(
            {name: column[ends > starts] for name, column in columns.items()}
        )


def _hash_windows(data: bytes, length: int) -> np.ndarray:
    """Hash every sliding window of ``length`` bytes, reading eight bytes at a time."""
    n_windows = len(data) - length + 1
    uint64_words = np.ndarray(len(data), "<u8", data + bytes(7), strides=1).copy()
    hashes = np.ones(n_windows, np.uint64)
    for offset in range(0, length, 8):
        hashes ^= uint64_words[offset : offset + n_windows] << 8 * max(
            offset + 8 - length, 0
        )
        hashes *= _HASH_MULTIPLIER
        hashes ^= hashes >> 32
    return hashes


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    span = 1
    while span < width:
        step = min(span, width - span)
        values = np.minimum(values[:-step], values[step:])
        span += step
    return values
