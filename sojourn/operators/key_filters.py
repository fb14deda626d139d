"""Bloom filter for pre-filtering rows by key without shuffling them.

The filter is a table of 64-bit words with at most ``FILTER_WORDS`` rows, so it can always be
broadcast. It has no false negatives. Beyond roughly ten million keys the false positive rate
climbs, which slows the exact matching downstream but never changes the result.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sojourn import scratch

_WORD_BITS, _PROBE_BITS, _PROBES = 20, 6, 3
FILTER_WORDS = 2**_WORD_BITS


def fingerprint(*key: Column | str) -> Column:
    """Hash a key to the bit width the filter uses. Equal keys of the same types hash equally."""
    return F.shiftrightunsigned(
        F.xxhash64(*key), 64 - _WORD_BITS - _PROBES * _PROBE_BITS
    )


def split(
    df: DataFrame, key_hash: Column, target_hashes: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into possible matches and definite non-matches for ``target_hashes``.

    ``key_hash`` and the single column of ``target_hashes`` both hold ``fingerprint`` values.
    """
    word_index, mask = _word_index_and_mask(target_hashes[0])
    bloom_filter = scratch.checkpoint(
        target_hashes.groupBy(word_index.alias("_word")).agg(
            F.bit_or(mask).alias("_bits")
        )
    )
    word_index, mask = _word_index_and_mask(key_hash)
    might_contain = (word_index == F.col("_word")) & (
        mask.bitwiseAND(F.bitwise_not("_bits")) == 0
    )
    return (
        df.join(F.broadcast(bloom_filter), might_contain, "left_semi"),
        df.join(F.broadcast(bloom_filter), might_contain, "left_anti"),
    )


def _word_index_and_mask(key_hash: Column) -> tuple[Column, Column]:
    """Return a fingerprint's word index in the filter and its bitmask within that word."""

    def probe_mask(probe: int) -> Column:
        bit_index = F.shiftright(key_hash, _WORD_BITS + probe * _PROBE_BITS).bitwiseAND(
            2**_PROBE_BITS - 1
        )
        return F.call_function(
            "shiftleft", F.lit(1).cast("bigint"), bit_index.cast("int")
        )

    return key_hash.bitwiseAND(FILTER_WORDS - 1), reduce(
        lambda a, b: a.bitwiseOR(b), map(probe_mask, range(_PROBES))
    )
