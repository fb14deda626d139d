"""Tests for benchmark overlap detection against a brute-force comparison of all window pairs."""

import pytest

from sojourn.llm.decontamination import drop_contaminated, find_overlap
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

QUESTION = generate_text(1, 24).split()
ITEMS = [
    (10, " ".join(QUESTION)),
    (9, " ".join(QUESTION[5:15])),
    (9, " ".join(QUESTION[5:15])),
    (3, "Red, green; BLUE"),
    (4, "École"),
    (5, "ha " * 11),
    (6, None),
    (7, "?!"),
    (None, "an item without id"),
]
ROWS = [
    (1, f"{generate_text(2, 9)} {', '.join(QUESTION).upper()}! {generate_text(3, 9)}"),
    (2, " ".join(QUESTION[:9])),
    (3, " ".join(QUESTION[-10:])),
    (4, " ".join(QUESTION[5:10] + QUESTION[:5])),
    (5, "red-green_blue red green blue, red green"),
    (5, "red-green_blue red green blue, red green"),
    (5, "école École ÉCOLE"),
    (6, "ha " * 25),
    (7, replace_random_words(" ".join(QUESTION), 1, 1)),
    (8, None),
    (9, ""),
    (None, "An item without id."),
    (11, f"{generate_text(4, 3_000)} {' '.join(QUESTION[2:13])}"),
]


def items(spark, rows):
    return spark.createDataFrame(rows, "item_id bigint, text string")


@pytest.mark.parametrize("window, containment, k", [(10, "1", 5), (None, "0.7", 3)])
def test_matches_brute_force(spark, window, containment, k):
    docs_df = with_clashing_columns(make_documents(spark, ROWS))
    results = find_overlap(
        docs_df, items(spark, ITEMS), window, float(containment), k
    ).collect()
    actual = [
        (row.doc_id, spans_to_tuples(row.hit_spans), row.item_ids) for row in results
    ]
    assert_same(
        actual, brute_force.benchmark_overlap(ROWS, ITEMS, window, containment, k)
    )
    assert_clashing_columns_kept(results)
    assert (1, [(9, 33)], ["10", "9"]) in actual
    assert (2, [], []) in actual


def test_handles_empty_inputs(spark):
    assert find_overlap(make_documents(spark, []), items(spark, ITEMS)).collect() == []
    assert_same(
        spans_to_tuples(
            drop_contaminated(make_documents(spark, ROWS), items(spark, [])).collect()
        ),
        ROWS,
    )
