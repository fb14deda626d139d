"""Tests for the Gaussian discriminant quality classifier: NumPy parity and edge cases."""

import numpy as np
import pytest

from sojourn.llm import quality
from tests.llm.helpers import (
    assert_clashing_columns_kept,
    make_documents,
    generate_text,
    with_clashing_columns,
)

# Transformations that deliberately corrupt synthetic text.
CORRUPTIONS = (
    str.upper,
    lambda text: text.replace(" ", "$$$ "),
    lambda text: (text.split()[0] + " ") * 60,
)
GOOD = [(i, generate_text(i, 40 + i).capitalize() + ".") for i in range(90)]
BAD_DOCS = [(i, CORRUPTIONS[i % 3](generate_text(i, i - 50))) for i in range(100, 160)]
LABELS = [(doc_id, int(doc_id < 100)) for doc_id, _ in GOOD + BAD_DOCS]


def make_labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id bigint, quality int")


def test_scores_match_regularized_gaussian_discriminant(spark):
    docs_df = make_documents(spark, GOOD + BAD_DOCS).repartition(3)
    model = quality.fit(
        docs_df, make_labels(spark, LABELS), pooling=0.3, shrinkage=0.6, refits=0
    )
    rows = (
        model.score(docs_df)
        .withColumn("x", quality.text_features())
        .orderBy("doc_id")
        .collect()
    )

    features = np.array([row.x for row in rows])
    features_by_class = features[len(GOOD) :], features[: len(GOOD)]
    pooled_cov = sum(len(c) * np.cov(c.T, bias=True) for c in features_by_class) / len(
        features
    )
    densities = []
    for class_features in features_by_class:
        blended_cov = 0.7 * np.cov(class_features.T, bias=True) + 0.3 * pooled_cov
        covariance = 0.4 * blended_cov + 0.6 * np.diag(
            np.maximum(features.var(axis=0), 1e-4)
        )
        centred = features - class_features.mean(axis=0)
        mahalanobis_sq = np.sum(
            centred * np.linalg.solve(covariance, centred.T).T, axis=1
        )
        normalizer = np.sqrt(np.linalg.det(covariance))
        densities.append(
            (len(class_features) + 1) * np.exp(-mahalanobis_sq / 2) / normalizer
        )
    assert [row.score for row in rows] == pytest.approx(
        densities[1] / sum(densities), abs=1e-8
    )


def test_scores_unseen_and_edge_case_rows_despite_noisy_labels(spark):
    unseen_docs = [
        (200, generate_text(200, 70) + "."),
        (201, generate_text(201, 70).upper()),
    ]
    edge_cases = [
        (202, None),
        (203, ""),
        (None, GOOD[0][1]),
        (204, generate_text(1, 100_000)),
        *unseen_docs,
    ]
    noisy_labels = [
        (0, 0),
        *LABELS[1:-1],
        (159, 1),
        (5, 0),
        (6, 1),
        (7, None),
        (None, 1),
        (999, 0),
    ]
    docs_df = with_clashing_columns(
        make_documents(spark, GOOD + BAD_DOCS + unseen_docs + edge_cases)
    )
    rows = (
        quality.fit(docs_df, make_labels(spark, noisy_labels)).score(docs_df).collect()
    )

    scores = {row.doc_id: row.score for row in rows}
    assert len(rows) == len(GOOD + BAD_DOCS + unseen_docs + edge_cases)
    assert all(0 <= score <= 1 for score in scores.values())
    assert min(scores[0], scores[200]) > 0.9 and max(scores[159], scores[201]) < 0.1
    assert (scores[202], scores[None]) == pytest.approx((scores[203], scores[0]))
    assert_clashing_columns_kept(rows)


@pytest.mark.parametrize("given, expected", [([], 0.5), ([(0, 1), (1, 1)], 0.75)])
def test_scores_are_constant_when_a_class_is_missing(spark, given, expected):
    docs_df = make_documents(spark, GOOD[:2] + BAD_DOCS[:1])
    model = quality.fit(docs_df, make_labels(spark, given))
    assert [row.score for row in model.score(docs_df).collect()] == pytest.approx(
        [expected] * 3
    )


def test_empty_input_returns_no_rows(spark):
    docs_df = make_documents(spark, [])
    assert (
        quality.fit(docs_df, make_labels(spark, LABELS)).score(docs_df).collect() == []
    )
