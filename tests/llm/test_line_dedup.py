"""Tests for template-based line deduplication on handcrafted documents."""

from sojourn.llm.line_dedup import drop_recurring_lines, find_recurring_templates
from tests.llm.helpers import (
    assert_clashing_columns_kept,
    assert_same,
    make_documents,
    spans_to_tuples,
    generate_text,
    with_clashing_columns,
)

# Fictional author names.
NAMES = ("ann", "bo", "cy", "di", "ed", "flo")


def make_page(page_id: int) -> str:
    return "\n".join(
        [
            "Accept  all cookies\r" if page_id % 2 else "Accept all cookies",
            generate_text(page_id, 12),
            "",
            f"Posted by {NAMES[page_id]} in the travel forum",
            f"It was {generate_text(100 + page_id, 6)}",
            f"{page_id} 20 30",
            f"Page {page_id} of 12",
        ]
    )


def expected_body(page_id: int) -> str:
    return f"{generate_text(page_id, 12)}\n\nIt was {generate_text(100 + page_id, 6)}\n{page_id} 20 30"


PAGES = [(page_id, make_page(page_id)) for page_id in range(6)]


def test_numbers_and_rare_fields_become_wildcards(spark):
    assert sorted(
        spans_to_tuples(
            find_recurring_templates(make_documents(spark, PAGES)).collect()
        )
    ) == [
        ("Accept all cookies", 6, 0),
        ("Page <*> of <*>", 6, 0),
        ("Posted by <*> in the travel forum", 6, 0),
    ]


def test_drops_only_recurring_lines(spark):
    long_line = generate_text(7, 3_000)
    unchanged_rows = [(10 + i, "one text\nin many copies") for i in range(6)]
    unchanged_rows += [
        (20 + i, f"in four texts only\n{generate_text(20 + i, 9)}") for i in range(4)
    ]
    unchanged_rows += [(30, "again\n" * 9)]
    rows = (
        PAGES
        + unchanged_rows
        + [(40 + i, f"{long_line}\n{generate_text(40 + i, 3)}") for i in range(5)]
    )
    rows += [
        (50, None),
        (51, ""),
        (None, "Page 1 of 2"),
        *[(52, "Page 3 of 4\nown")] * 2,
    ]

    result = drop_recurring_lines(
        with_clashing_columns(make_documents(spark, rows))
    ).collect()
    expected = [(page_id, expected_body(page_id), 7, 3) for page_id in range(6)]
    expected += [
        (doc_id, text, text.count("\n") + 1, 0) for doc_id, text in unchanged_rows
    ]
    expected += [(40 + i, generate_text(40 + i, 3), 2, 1) for i in range(5)]
    expected += [
        (50, None, 0, 0),
        (51, "", 0, 0),
        (None, "", 1, 1),
        *[(52, "own", 2, 1)] * 2,
    ]
    assert_same(
        [(row.doc_id, row.text, row.n_lines, row.n_dropped) for row in result], expected
    )
    assert_clashing_columns_kept(result)


def test_keep_first_preserves_lines_in_first_document(spark):
    cleaned_df = drop_recurring_lines(
        make_documents(spark, PAGES).repartition(3), keep_first=True
    )
    expected = {0: make_page(0)} | {
        page_id: expected_body(page_id) for page_id in range(1, 6)
    }
    assert {row.doc_id: row.text for row in cleaned_df.collect()} == expected


def test_drops_long_line_shared_by_two_distinct_texts(spark):
    shared = generate_text(1, 51)
    shorter = generate_text(2, 50)
    duplicated = generate_text(3, 60)
    numbered = generate_text(4, 60)
    double_spaced = shared.replace(" ", "  ")
    texts = {
        0: f"{shared}\nfirst",
        1: f"second\n{double_spaced}",
        2: f"{shorter}\na",
        3: f"{shorter}\nb",
    }
    texts |= {
        4: f"{duplicated}\n{duplicated}",
        5: f"{duplicated}\n{duplicated}",
        6: f"{numbered} 1",
        7: f"{numbered} 2",
    }
    docs_df = make_documents(spark, texts.items())

    def deduplicate_lines(**options):
        return {
            row.doc_id: row.text
            for row in drop_recurring_lines(docs_df, **options).collect()
        }

    assert deduplicate_lines() == texts | {0: "first", 1: "second"}
    assert deduplicate_lines(keep_first=True) == texts | {1: "second"}
    assert spans_to_tuples(find_recurring_templates(docs_df).collect()) == [
        (shared, 2, 0)
    ]


def test_empty_input_returns_no_rows(spark):
    assert drop_recurring_lines(make_documents(spark, [])).collect() == []
