"""End-to-end pipeline tests on a corpus that exercises every stage."""

from collections import Counter
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from sojourn.llm.workspace import Workspace, materialize
from tests.llm.helpers import (
    assert_clashing_columns_kept,
    replace_random_words,
    generate_text,
    with_clashing_columns,
)

FOOTER = "Follow us for more stories."
ITEM = generate_text(999, 15)


def write_corpus(spark, output_dir, texts, labels):
    rows = [(doc_id, text, None if doc_id % 4 else "web") for doc_id, text in texts]
    docs_df = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    enriched_df = docs_df.withColumns(
        {"n_chars": F.length("text").cast("bigint"), "score": F.lit("mine")}
    )
    with_clashing_columns(enriched_df).write.parquet(f"{output_dir}/documents.parquet")
    labels_df = spark.createDataFrame(labels, "doc_id bigint, quality int")
    labels_df.write.parquet(f"{output_dir}/labels.parquet")
    benchmark_df = spark.createDataFrame([(1, ITEM)], "item_id bigint, text string")
    benchmark_df.write.parquet(f"{output_dir}/benchmark.parquet")


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    texts = {
        i: f"{generate_text(i, 100 + i)}." + (f"\n{FOOTER}" if i < 10 else "")
        for i in range(60)
    }
    texts |= {
        60: replace_random_words(texts[20], 1, 1),
        61: texts[21],
        62: f"{generate_text(62, 99)} {ITEM}.",
    }
    # Deliberately corrupted texts serve as the classifier's negative examples.
    corrupted_texts = {
        i: generate_text(i, 90).upper().replace(" ", "!! ") for i in range(100, 130)
    }
    corrupted_texts |= {130: None, 131: "", 132: None, 133: ""}
    labels = [(i, int(i in texts)) for i in texts | corrupted_texts]
    write_corpus(
        spark, tmp_path, [*(texts | corrupted_texts).items(), (30, texts[30])], labels
    )

    docs_df = spark.read.parquet(f"{tmp_path}/documents.parquet")
    stage_outputs = {}
    schema = docs_df.schema
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.schema == schema
        docs_df = materialize(stage(spark, docs_df, str(tmp_path)))
        stage_outputs[name] = docs_df.collect()
    ids_by_stage = {
        name: sorted(row.doc_id for row in rows) for name, rows in stage_outputs.items()
    }

    assert (
        ids_by_stage["quality_classifier"]
        == ids_by_stage["line_dedup"]
        == sorted([*texts, 30])
    )
    assert [
        row.doc_id for row in stage_outputs["line_dedup"] if FOOTER in row.text
    ] == [0]
    assert all(row.n_chars == len(row.text) for row in stage_outputs["line_dedup"])
    assert ids_by_stage["jaccard_join"] == [*range(60), 62]
    assert ids_by_stage["decontamination"] == list(range(60))
    assert set(Counter(ids_by_stage["source_mixing"]).values()) == {1, 2}
    word_counts = {
        name: sum(len(row.text.split()) for row in rows)
        for name, rows in stage_outputs.items()
    }
    assert word_counts["source_mixing"] == pytest.approx(
        1.5 * word_counts["decontamination"], abs=80
    )
    assert {row.score for row in stage_outputs["source_mixing"]} == {"mine"}
    assert_clashing_columns_kept(stage_outputs["source_mixing"])


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    write_corpus(spark, tmp_path, [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_workspace_cleans_up_only_its_own_tables(spark):
    with Workspace(spark) as workspace:
        temp_df = workspace.store(spark.range(3))
        materialized_df = materialize(temp_df)
        files = [Path(urlparse(uri).path) for uri in temp_df.inputFiles()]
        assert all(file.exists() for file in files)
    assert not any(file.exists() for file in files)
    assert materialized_df.count() == 3
