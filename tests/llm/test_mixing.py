"""Tests for water-filling budget allocation and how closely sampling matches each source's target."""

from collections import Counter

import pytest

from sojourn.llm.mixing import assign_cyclic_weights, mix_sources, explode_copies
from tests.llm.helpers import (
    assert_clashing_columns_kept,
    assert_same,
    with_clashing_columns,
)

SCHEMA = "doc_id bigint, source string, text string"
# Number of ten-word documents per source. The last source has no weight.
COUNTS = {"small": 10, "medium": 45, "large": 100, None: 100, "unlisted": 45}
WEIGHTS = [
    ("small", 3.0),
    ("medium", 2.0),
    ("large", 3.0),
    (None, 2.0),
    ("absent", 9.0),
]
ROWS = [(i, source, "w\t" * 10) for i, source in enumerate(Counter(COUNTS).elements())]


def run_mix_sources(spark, rows, budget, partitions=2, seed=0):
    docs_df = with_clashing_columns(spark.createDataFrame(rows, SCHEMA)).repartition(
        partitions
    )
    weights_df = spark.createDataFrame(WEIGHTS, "source string, weight double")
    return mix_sources(docs_df, weights_df, budget, seed=seed)


def test_redistributes_excess_budget_until_no_source_exceeds_cap(spark):
    rows = ROWS + [(900, "large", None), (None, "large", " "), (901, "hollow", "")]
    result = run_mix_sources(spark, rows, budget=1.401).collect()
    # Of 4,203 words, "small" is capped at 200, pushing "medium" past its cap of 900; 3,103 remain.
    targets = {"small": 200, "medium": 900, "large": 1861.8, None: 1241.2}
    targets |= {"unlisted": 0, "hollow": 0}
    assert {row.source: row.target for row in result} == pytest.approx(targets)
    sampled_words = Counter()
    for row in result:
        sampled_words[row.source] += row["size"] * row.copies
    assert sampled_words == Counter(
        {"small": 200, "medium": 900, "large": 1860, None: 1240}
    )
    assert {row.copies for row in result if row.source == "large" and row["size"]} == {
        1,
        2,
    }
    assert {row.copies for row in result if not row["size"]} == {0}
    assert_clashing_columns_kept(result)

    assert_same(
        run_mix_sources(spark, rows[::-1], budget=1.401, partitions=5).collect(), result
    )
    assert set(run_mix_sources(spark, rows, budget=1.401, seed=1).collect()) != set(
        result
    )


def test_budget_above_all_caps_yields_two_copies_per_document(spark):
    rows = [(1, "small", "a b"), (1, "small", "a b"), (None, "large", "w " * 100_000)]
    copies = explode_copies(run_mix_sources(spark, rows, budget=5)).collect()
    expected = [(1, 1), (1, 2), (1, 1), (1, 2), (None, 1), (None, 2)]
    assert_same([(row.doc_id, row.epoch) for row in copies], expected)


def test_weights_cycle_in_code_point_order_with_null_last(spark):
    sources = ["a", None, "é", "B", "a", "src10", "src2"]
    docs_df = spark.createDataFrame([(1, source, "w") for source in sources], SCHEMA)
    weights = dict(assign_cyclic_weights(docs_df, (3, 1, 2)).collect())
    assert weights == {"B": 3, "a": 1, "src10": 2, "src2": 3, "é": 1, None: 2}


def test_empty_input_returns_no_rows(spark):
    docs_df = spark.createDataFrame([], SCHEMA)
    assert mix_sources(docs_df, assign_cyclic_weights(docs_df, (1,))).collect() == []
