"""Build a training mix from raw documents: filter, deduplicate, decontaminate and mix.

Every stage takes the Spark session, the output of the previous stage and the corpus directory, which
also holds the ``labels`` and ``benchmark`` tables. This module belongs to ``sojourn.llm``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sojourn.llm import corpus, decontamination, jaccard_join, line_dedup, mixing
from sojourn.llm.frames import pack_extra_columns, restore_columns
from sojourn.llm.workspace import materialize


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects. Null text is scored as empty."""
    scored_df = corpus.score_corpus_quality(pack_extra_columns(docs), sf_dir)
    return restore_columns(scored_df.filter(F.col("score") >= corpus.MIN_QUALITY), docs)


def drop_recurring_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep each recurring line template in its first document only. No documents are dropped."""
    cleaned_df = restore_columns(
        line_dedup.drop_recurring_lines(pack_extra_columns(docs), keep_first=True), docs
    )
    if "n_chars" not in docs.columns:
        return cleaned_df
    return cleaned_df.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate cluster and all documents without words."""
    return jaccard_join.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage. Documents without words are kept."""
    return decontamination.drop_contaminated(
        docs, corpus.read(spark, sf_dir, "benchmark")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per sampled copy, with its ``epoch``. Documents without words are dropped."""
    return mixing.explode_copies(corpus.plan_training_mix(docs))


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", drop_recurring_lines),
    ("jaccard_join", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus, materializing each stage's output to shared storage."""
    docs = corpus.read(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
