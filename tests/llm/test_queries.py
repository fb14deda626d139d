"""Tests for the corpus queries using the sample tables."""

import hashlib
import html
import re
import zlib
from collections import Counter

import pytest

from sojourn.llm import queries
from sojourn.llm.statements import get_sql_statement
from tests.helpers import assert_matches_sql, run_sql, to_tuples
from tests.llm import brute_force
from tests.llm.helpers import assert_same


@pytest.mark.parametrize("name", ["benchmark_overlap", "near_duplicate_components"])
def test_query_matches_reference_sql(spark, sample_dir, name):
    assert_matches_sql(
        getattr(queries, name)(spark, sample_dir), sample_dir, get_sql_statement(name)
    )


def test_repeated_bytes_matches_brute_force(spark, small_dir):
    rows = to_tuples(run_sql(small_dir, "SELECT doc_id, text FROM documents"))
    expected = [
        (
            doc_id,
            size,
            size - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for (_, text), (doc_id, spans, retained_bytes) in zip(
            rows, brute_force.remove_repeated_substrings(rows, 50)
        )
        for size in [len(text.encode())]
    ]
    assert_same(to_tuples(queries.repeated_bytes(spark, small_dir)), expected)


def test_nearest_neighbours_recall(spark, sample_dir):
    vectors = dict(
        to_tuples(run_sql(sample_dir, "SELECT vec_id, embedding FROM embeddings"))
    )
    query_ids = [vec_id for vec_id in vectors if vec_id % 50 == 0]
    expected = {
        (q, neighbour_id)
        for q in query_ids
        for neighbour_id, _ in brute_force.nearest_neighbours(vectors, q, 5)
    }
    actual = set(
        to_tuples(
            queries.nearest_neighbours(spark, sample_dir).select("query_id", "vec_id")
        )
    )
    assert len(actual) == len(expected) and len(actual & expected) >= 0.9 * len(
        expected
    )


def test_source_mix_allocates_full_budget(spark, sample_dir):
    rows = queries.source_mix(spark, sample_dir).collect()
    targets = {row.source: row.target for row in rows}
    assert sum(targets.values()) == pytest.approx(
        1.5 * sum(row["size"] for row in rows)
    )
    for source, target in targets.items():
        source_rows = [row for row in rows if row.source == source]
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row["size"] for row in source_rows) / 2
        )
        assert all(row.taken <= 2 * row["size"] for row in source_rows)


def test_main_texts_match_article_content(spark, sample_dir):
    expected = {}
    for page_id, markup in to_tuples(
        run_sql(sample_dir, "SELECT page_id, html FROM pages")
    ):
        article = re.search("<article>(.*)</article>", markup, re.DOTALL)[1]
        expected[page_id] = " ".join(
            html.unescape(re.sub("<[^>]*>", " ", article)).split()
        )
    assert {
        r.page_id: r.text for r in queries.main_texts(spark, sample_dir).collect()
    } == expected


def test_quality_classifier_accuracy_on_held_out_labels(spark, sample_dir):
    labels = dict(to_tuples(run_sql(sample_dir, "SELECT doc_id, quality FROM labels")))
    rows = queries.quality_scores(spark, sample_dir).collect()
    assert all(
        r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 4 == 2) for r in rows
    )
    held_out_rows = [row for row in rows if row.held_out and row.doc_id in labels]
    confusion_matrix = Counter(
        (labels[row.doc_id], row.predicted) for row in held_out_rows
    )
    assert (
        confusion_matrix[0, 0] + confusion_matrix[1, 1]
        >= 0.95 * confusion_matrix.total()
    )
    assert confusion_matrix[0, 0] > 3 * confusion_matrix[0, 1]


def test_every_url_is_classified(spark, sample_dir):
    rows = queries.url_verdicts(spark, sample_dir).collect()
    assert [(len(rows),)] == to_tuples(
        run_sql(sample_dir, "SELECT count(*) FROM pages")
    )
    assert {row.verdict for row in rows if row.rule == "com/"} == {"allow"}
    assert {row.verdict for row in rows} == {"allow", "block"}
    assert any(row.mined_rule for row in rows)


def test_license_findings_match_license_mentions(spark, sample_dir):
    findings = queries.license_findings(spark, sample_dir).collect()
    cases = [("base_labels", "mit", "MIT License"), ("labels", "cc-by-nc", "BY-NC")]
    for column, label, phrase in cases:
        expected = run_sql(
            sample_dir, f"SELECT doc_id FROM documents WHERE text LIKE '%{phrase}%'"
        )
        assert_same(
            [(row.doc_id,) for row in findings if label in row[column]],
            to_tuples(expected),
        )


def test_license_scan_avoids_text_shuffles_and_python_udfs(
    spark, settings, capsys, small_dir
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    queries.license_findings(spark, small_dir).explain("formatted")
    plan = capsys.readouterr().out
    shuffle_inputs = re.findall(r"\) Exchange\nInput (.*)", plan)
    assert shuffle_inputs and not re.search(
        r"\b(text|words)#", " ".join(shuffle_inputs)
    )
    assert not re.search("Python|Arrow|Cartesian|NestedLoop", plan)
