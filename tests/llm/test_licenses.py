"""Tests for exact matching of license names and fuzzy matching of license notices."""

import pytest

from sojourn.llm.license_templates import BASE_NAMES, NOTICES, Template
from sojourn.llm.licenses import scan_licenses
from tests.llm import brute_force
from tests.llm.helpers import (
    assert_clashing_columns_kept,
    assert_same,
    make_documents,
    generate_text,
    with_clashing_columns,
)

MIT_NOTICE = next(notice for notice in NOTICES if notice.label == "mit")


def test_finds_all_license_name_occurrences(spark):
    rows = [
        (1, "MIT license, mit-LICENSE\nmit license"),
        (2, "the GNU General\tPublic License or the Apache License"),
        (3, "permit license; mit licenses; general license; apache, no license"),
        (4, f"{generate_text(1, 50_000)} MIT License"),
        (5, None),
        (6, ""),
        (7, "mit"),
        (8, "mit license"),
        (8, "mit license"),
        (8, "no apache license"),
        (None, "mit license"),
    ]
    expected = []
    for doc_id, text in rows:
        doc_tokens = brute_force.tokenize(text)
        matches = [
            (start, template.label)
            for template in BASE_NAMES
            for name_tokens in [brute_force.tokenize(template.text)]
            for start in range(len(doc_tokens))
            if doc_tokens[start : start + len(name_tokens)] == name_tokens
        ]
        expected.append((doc_id, sorted(matches)))
    results = scan_licenses(
        with_clashing_columns(make_documents(spark, rows)), BASE_NAMES
    ).collect()
    actual = [
        (row.doc_id, [(s.first_word, s.label) for s in row.license_spans])
        for row in results
    ]
    assert_same(actual, expected)
    assert (1, [(0, "mit"), (2, "mit"), (4, "mit")]) in actual
    assert_clashing_columns_kept(results)


def test_notice_matching_tolerates_edits_but_not_reordering(spark):
    words = [word.decode() for word in brute_force.tokenize(MIT_NOTICE.text)]
    n = len(words)
    texts = {
        1: ["see"] + words + words,
        2: words[:9] + ["two", "more"] + words[9:],
        3: words[:12] + words[13:],
        4: words[: n // 2],
        5: words[n // 2 :] + words[: n // 2],
    }
    rows = [(doc_id, " ".join(text)) for doc_id, text in texts.items()]
    spans_by_doc = {
        row.doc_id: [
            (s.first_word, s.last_word, s.label, s.coverage) for s in row.license_spans
        ]
        for row in scan_licenses(make_documents(spark, rows)).collect()
    }
    assert spans_by_doc == {
        1: [(1, n, "mit", 1.0), (n + 1, 2 * n, "mit", 1.0)],
        2: [(0, n + 1, "mit", pytest.approx(n / (n + 2)))],
        3: [(0, n - 2, "mit", pytest.approx((n - 1) / n))],
        4: [],
        5: [],
    }


def test_handles_empty_corpus_and_blank_template(spark):
    assert scan_licenses(make_documents(spark, [])).collect() == []
    scanned_df = scan_licenses(
        make_documents(spark, [(1, "mit license")]), [Template("blank", "")]
    )
    assert scanned_df.first().license_spans == []
