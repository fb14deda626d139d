"""Tests comparing BWT merging with sorted rotations and substring deduplication with brute force."""

from itertools import pairwise
from os.path import commonprefix

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from sojourn.llm import bwt
from sojourn.llm.suffix_dedup import remove_repeats
from tests.llm import brute_force
from tests.llm.helpers import (
    assert_clashing_columns_kept,
    assert_same,
    make_documents,
    replace_random_words,
    spans_to_tuples,
    generate_text,
    with_clashing_columns,
)

SHARD_STRATEGY = st.lists(
    st.sampled_from([0, 97, 98, 255]), min_size=1, max_size=60
).map(bytes)


@settings(deadline=None)
@given(
    st.lists(SHARD_STRATEGY, min_size=1, max_size=5),
    st.integers(1, 70),
    st.integers(1, 8),
)
def test_merge_sorts_rotations_and_computes_lcp_array(shards, depth, width):
    prefix_len = depth * width
    prefixes = [
        (s * (prefix_len + 1))[start : start + prefix_len]
        for s in shards
        for start in range(len(s))
    ]
    transforms = [
        bwt.transform(np.frombuffer(shard, np.uint8), depth, width) for shard in shards
    ]
    suffix_array, lcp_array = bwt.merge(transforms, depth)

    ordered_prefixes = [prefixes[start] for start in suffix_array]
    assert sorted(suffix_array) == list(range(len(prefixes)))
    assert ordered_prefixes == sorted(prefixes)
    assert list(lcp_array) == [
        0,
        *(len(commonprefix(pair)) // width for pair in pairwise(ordered_prefixes)),
    ]


def check_against_brute_force(spark, rows, min_bytes=50, **options):
    result_df = remove_repeats(
        with_clashing_columns(make_documents(spark, rows)), min_bytes, **options
    )
    result = result_df.collect()
    actual = [
        (row.doc_id, spans_to_tuples(row.removed), bytes(row.kept)) for row in result
    ]
    assert_same(actual, brute_force.remove_repeated_substrings(rows, min_bytes))
    assert_clashing_columns_kept(result)
    return {doc_id: spans for doc_id, spans, _ in actual}


def test_handles_repeated_passages_duplicates_and_edge_cases(spark):
    passage = generate_text(1, 30)
    long_text = generate_text(2, 30_000)
    rows = [
        (-5, f"{passage} and again {passage}"),
        (1, f"<{passage[:50]}>"),
        (2, f"[{passage[:49]}]"),
        (3, long_text),
        (4, replace_random_words(long_text, 1, 40)),
        (5, long_text),
        (5, long_text),
        (6, generate_text(3, 20)),
        (6, generate_text(3, 20) + " under the same id"),
        (None, passage),
        (None, generate_text(4, 20)),
        (7, generate_text(4, 20)),
        (8, None),
        (9, ""),
        (10, "short"),
        (11, "short"),
        (12, "é" * 30 + "à"),
        (13, "é" * 30 + "è"),
        (14, "ab" * 20_000),
        (15, "ba" * 9_000 + "\0" * 70),
        (2**63 - 1, "\0" * 50),
    ]
    removed_spans = check_against_brute_force(spark, rows)
    assert (
        removed_spans[-5],
        removed_spans[1],
        removed_spans[2],
        removed_spans[7],
    ) == ([], [(1, 51)], [], [])
    assert removed_spans[13] == [(0, 61)]


def test_skewed_anchors_and_small_shards_do_not_affect_results(spark):
    base_text = generate_text(5, 60)
    shared_line = generate_text(6, 12)
    rows = [(i, replace_random_words(base_text, i, 3)) for i in range(40)]
    rows += [
        (i, f"{generate_text(i, 5)}\n{shared_line}\n{generate_text(-i, 5)}")
        for i in range(40, 100)
    ]
    check_against_brute_force(spark, rows, min_bytes=13, shard_bytes=64, crowded=8)


def test_empty_input_returns_no_rows(spark):
    assert remove_repeats(make_documents(spark, [])).collect() == []
