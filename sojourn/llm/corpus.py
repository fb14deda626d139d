"""Read the tables of a corpus directory and define the policies used to prepare them."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sojourn.functions.literals import create_literal_df
from sojourn.llm import mixing, quality, url_filter, urls

# Minimum score for a document to pass the quality filter.
MIN_QUALITY = 0.7
# Weights are assigned round-robin in source order. The budget is a multiple of the corpus size.
SOURCE_WEIGHTS = (3, 1, 2)
MIX_BUDGET = 1.5
MAX_EPOCHS = 2
# Each rule is (host, path prefix, verdict).
URL_RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)


def read(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the ``documents``, ``embeddings``, ``pages``, ``benchmark`` or ``labels`` table."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def held_out() -> Column:
    """Return true for the 25% of document IDs whose labels are held out for testing."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def score_corpus_quality(docs: DataFrame, data_dir: str) -> DataFrame:
    """Fit a quality model on the training labels and score the documents."""
    train_labels_df = read(docs.sparkSession, data_dir, "labels").filter(~held_out())
    return quality.fit(docs, train_labels_df).score(docs)


def plan_training_mix(docs: DataFrame) -> DataFrame:
    """Add the number of copies of each document to include in the training mix."""
    weights = mixing.assign_cyclic_weights(docs, SOURCE_WEIGHTS)
    return mixing.mix_sources(docs, weights, MIX_BUDGET, MAX_EPOCHS)


def create_url_rules_df(spark: SparkSession) -> DataFrame:
    """Return ``URL_RULES`` as a DataFrame."""
    return create_literal_df(
        spark, URL_RULES, dict.fromkeys(("host", "path", "verdict"), "string")
    )


def label_urls(
    pages_df: DataFrame, labels_df: DataFrame, rules_df: DataFrame
) -> DataFrame:
    """Flag URLs as ``unwanted`` using the URL rules, falling back to their document's labels.

    The last number in a page's path is its document ID. Toxic or low-quality documents are
    unwanted. URLs with neither a matching rule nor a label get null.
    """
    doc_id_text = F.regexp_extract(urls.path(F.col("url")), r"(?<!\d)(\d++)\D*+$", 1)
    verdicts_df = url_filter.apply_listed_rules(
        pages_df.select("url").distinct(), rules_df
    )
    doc_flags_df = labels_df.groupBy("doc_id").agg(
        F.expr("bool_or(quality = 0 OR toxic = 1) AS poor")
    )
    unmatched_df = verdicts_df.filter("verdict IS NULL").withColumn(
        "doc_id", doc_id_text.try_cast("bigint")
    )
    rule_labels_df = verdicts_df.select(
        "url", (F.col("verdict") == url_filter.BLOCK).alias("unwanted")
    )
    return rule_labels_df.union(
        unmatched_df.join(doc_flags_df, "doc_id").select("url", "poor")
    )
