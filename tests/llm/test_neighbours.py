"""Tests comparing the projection index with brute-force nearest-neighbour search."""

import math

import numpy as np
import pytest

from sojourn.llm.neighbours import build_index, chi_square_quantile
from tests.helpers import assert_same_rows
from tests.llm import brute_force
from tests.llm.helpers import spans_to_tuples, with_clashing_columns

SCHEMA = "vec_id bigint, embedding array<double>"


@pytest.mark.parametrize(
    "p, degrees, value", [(0.95, 1, 3.841), (0.95, 12, 21.026), (0.5, 7, 6.346)]
)
def test_chi_square_quantiles_match_reference_values(p, degrees, value):
    assert chi_square_quantile(p, degrees) == pytest.approx(value, abs=1e-3)


def test_recall_increases_with_confidence(spark):
    vectors = dict(
        enumerate(np.random.default_rng(0).standard_normal((900, 24)).tolist())
    )
    vectors_df = spark.createDataFrame(list(vectors.items()), SCHEMA)
    index = build_index(vectors_df, shard_rows=500, leaf_rows=16)
    query_ids = range(0, 900, 20)
    expected = {
        (q, neighbour_id)
        for q in query_ids
        for neighbour_id, _ in brute_force.nearest_neighbours(vectors, q, 5)
    }

    def compute_recall(confidence: float) -> float:
        result_df = index.search(
            vectors_df.filter("vec_id % 20 = 0"), 5, confidence, block_rows=20
        )
        return len(
            expected & {(row.query_id, row.vec_id) for row in result_df.collect()}
        ) / len(expected)

    assert compute_recall(0.2) < 0.9 <= compute_recall(0.95) <= compute_recall(1.0) == 1


def test_handles_ties_and_invalid_vectors(spark):
    valid_vectors = {i: [1.0, 2.0, 3.0] for i in range(40, 0, -1)}
    valid_vectors |= {
        50: [3.0, 2.0, 1.5],
        51: [-1.0, 0.5, 0.0],
        60: [1.0, 0.0],
        61: [1.0, 1.0],
        70: [2.0],
    }
    invalid_vectors = [
        None,
        [],
        [0.0] * 3,
        [1.0, None, 1.0],
        [1.0, math.nan, 1.0],
        [math.inf, 1.0, 1.0],
    ]
    rows = [
        *valid_vectors.items(),
        (1, valid_vectors[1]),
        (None, valid_vectors[1]),
        *enumerate(invalid_vectors, 80),
    ]
    vectors_df = with_clashing_columns(spark.createDataFrame(rows, SCHEMA))
    result_df = build_index(vectors_df, shard_rows=20, leaf_rows=4).search(
        vectors_df, confidence=0.999
    )
    expected = [
        (query_id, rank, neighbour_id, score)
        for query_id in valid_vectors
        for rank, (neighbour_id, score) in enumerate(
            brute_force.nearest_neighbours(valid_vectors, query_id, 5), 1
        )
    ]
    assert_same_rows(spans_to_tuples(result_df.collect()), expected, tolerance=1e-14)


def test_handles_extreme_magnitudes_and_empty_tables(spark):
    vectors_df = spark.createDataFrame(
        [(1, [3e200, 4e200]), (2, [4e-200, 3e-200])], SCHEMA
    )
    index = build_index(vectors_df)
    empty_df = vectors_df.limit(0)
    assert_same_rows(
        spans_to_tuples(index.search(vectors_df).collect()),
        [(1, 1, 2, 0.96), (2, 1, 1, 0.96)],
    )
    assert (
        index.search(empty_df).collect()
        == build_index(empty_df).search(vectors_df).collect()
        == []
    )
