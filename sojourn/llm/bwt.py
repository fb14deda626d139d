"""Compute per-shard Burrows-Wheeler transforms and merge them by refining their interleave.

See Holt and McMillan, "Merging of multi-string BWTs with applications", 2014. The same passes yield
the longest common prefix (LCP) array, as in Egidi and Manzini, "Lightweight BWT and LCP merging via
the Gap algorithm", 2017. Each shard is a cyclic string. A symbol is ``width`` bytes, so one pass
refines by several bytes. Suffixes start at every byte and are compared over ``depth`` symbols.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np


class BurrowsWheelerTransform(NamedTuple):
    """The start offset and preceding symbol of each of a shard's suffixes, in sorted order."""

    starts: np.ndarray
    preceding: np.ndarray


def transform(shard: np.ndarray, depth: int, width: int = 1) -> BurrowsWheelerTransform:
    """Sort one shard's suffixes. Each step packs as many previous ranks as fit into a sort key."""
    key = _pack_values(shard.astype(np.uint64), bits=8, parts=8, span=1)
    span = 8
    symbols = key >> 8 * (8 - width)
    suffix_array = np.argsort(key)
    bits = len(shard).bit_length()
    while span < depth * width:
        key[suffix_array] = np.cumsum(_mark_run_starts(key[suffix_array]))
        parts = min(64 // bits, -(-depth * width // span))
        key = _pack_values(key, bits, parts, span)
        span = span * parts
        suffix_array = _argsort_symbols(key)
    return BurrowsWheelerTransform(
        suffix_array, symbols.take(suffix_array - width, mode="wrap")
    )


def merge(
    shards: Sequence[BurrowsWheelerTransform], depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the merged suffix array of all shards and its LCP array, measured in symbols.

    Positions are offsets into the concatenated shards. Suffixes are never compared directly: the
    interleave starts in shard order, and each pass stably sorts its rows by preceding symbol,
    extending the sorted prefix by one symbol. Bucket boundaries persist across passes.
    """
    offsets = np.cumsum([0, *(len(shard.starts) for shard in shards)])
    preceding = np.concatenate([shard.preceding for shard in shards])
    # Map each row of a shard to the row of the suffix that starts one symbol earlier.
    lf_mapping = np.empty(len(preceding), np.intp)
    for shard, shard_start, shard_end in zip(shards, offsets, offsets[1:]):
        lf_mapping[shard_start + _argsort_symbols(shard.preceding)] = np.arange(
            shard_start, shard_end
        )

    sort_order = _argsort_symbols(preceding)
    interleave = lf_mapping.take(sort_order)
    is_boundary = _mark_run_starts(preceding.take(sort_order))
    lcp = (~is_boundary).astype(np.int32)
    for _ in range(1, depth):
        if is_boundary.all():
            break
        sort_order = _argsort_symbols(preceding.take(interleave))
        interleave = lf_mapping.take(interleave.take(sort_order))
        is_boundary |= _mark_run_starts(
            np.cumsum(is_boundary, dtype=np.int32).take(sort_order)
        )
        lcp += ~is_boundary
    starts = np.concatenate(
        [shard.starts + shard_start for shard, shard_start in zip(shards, offsets)]
    )
    return starts[interleave], lcp


def _argsort_symbols(symbols: np.ndarray) -> np.ndarray:
    """Return the indices that stably sort the symbols."""
    index_bits = len(symbols).bit_length()
    if int(symbols.max()).bit_length() + index_bits > 64:
        return np.argsort(symbols, kind="stable")
    # Sorting packed (symbol, index) integers is several times faster than argsort.
    keys = np.sort(symbols << index_bits | np.arange(len(symbols), dtype=np.uint64))
    return (keys & (1 << index_bits) - 1).view(np.int64)


def _pack_values(values: np.ndarray, bits: int, parts: int, span: int) -> np.ndarray:
    """Bit-pack ``parts`` values at stride ``span`` into one key per position, wrapping around."""
    key = values
    for part in range(1, parts):
        key = key << bits | np.roll(values, -part * span)
    return key


def _mark_run_starts(values: np.ndarray) -> np.ndarray:
    return np.append(True, values[1:] != values[:-1])
