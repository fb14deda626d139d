"""Queries that run each operator on a full table in a corpus directory and report per-row metrics."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sojourn.llm import (
    corpus,
    decontamination,
    html_extraction,
    jaccard_join,
    licenses,
    line_dedup,
    neighbours,
    suffix_dedup,
    texts,
    url_filter,
)
from sojourn.llm.frames import total_span_length
from sojourn.llm.license_templates import BASE_NAMES


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the bytes removed per document by deduplicating 50-byte substrings across documents."""
    return suffix_dedup.remove_repeats(
        corpus.read(spark, data_dir, "documents")
    ).select(
        "doc_id",
        F.octet_length(texts.text()).cast("bigint").alias("n_bytes"),
        total_span_length(F.col("removed")).alias("n_removed"),
        F.size("removed").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top five cosine neighbours of each vector whose id is divisible by 50."""
    vectors = corpus.read(spark, data_dir, "embeddings")
    return neighbours.build_index(vectors).search(vectors.filter("vec_id % 50 = 0"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's token contribution to the training mix and its source's target."""
    mixed = corpus.plan_training_mix(corpus.read(spark, data_dir, "documents"))
    sampled_tokens = (F.col("size") * F.col("copies")).alias("taken")
    return mixed.select(
        "doc_id", "size", "source_size", "target", sampled_tokens, "source", "copies"
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document covered by a 10-gram shared with a benchmark item."""
    items = corpus.read(spark, data_dir, "benchmark")
    return decontamination.find_overlap(
        _load_documents_with_word_counts(spark, data_dir), items
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text from each page."""
    extracted = html_extraction.extract_main_text(corpus.read(spark, data_dir, "pages"))
    return extracted.select("page_id", "url", "text", _n_chars())


def texts_without_recurring_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines whose template occurs in 5+ distinct texts and long lines that occur in 2+."""
    cleaned = line_dedup.drop_recurring_lines(corpus.read(spark, data_dir, "documents"))
    return cleaned.select("doc_id", "n_lines", "n_dropped", "text", _n_chars())


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality and flag whether its label was held out from training."""
    scored = corpus.score_corpus_quality(
        corpus.read(spark, data_dir, "documents"), data_dir
    )
    predicted = (F.col("score") >= corpus.MIN_QUALITY).cast("int").alias("predicted")
    return scored.select(
        "doc_id", corpus.held_out().alias("held_out"), "score", predicted
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each page's URL is allowed by explicit rules, falling back to mined rules."""
    pages = corpus.read(spark, data_dir, "pages")
    explicit_rules = corpus.create_url_rules_df(spark)
    examples = corpus.label_urls(
        pages, corpus.read(spark, data_dir, "labels"), explicit_rules
    )
    classified = url_filter.classify_urls(
        pages, explicit_rules, url_filter.mine_rules(examples)
    )
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "mined_rule", "confidence"
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using a Jaccard threshold of 0.8 on five-word shingles."""
    components = jaccard_join.find_near_duplicates(
        corpus.read(spark, data_dir, "documents")
    )
    return components.select("doc_id", "n_shingles", "component_id")


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the licences each document names or quotes, and where the three base names occur."""
    scanned = licenses.scan_licenses(_load_documents_with_word_counts(spark, data_dir))
    spans = F.col("license_spans")
    base_spans = F.filter(spans, lambda span: span.template < len(BASE_NAMES))
    return scanned.select(
        "doc_id",
        "n_words",
        F.size(base_spans).cast("bigint").alias("n_base"),
        F.array_min(base_spans.first_word).alias("first_word"),
        F.array_max(base_spans.first_word).alias("last_word"),
        _concat_labels(base_spans).alias("base_labels"),
        _concat_labels(spans).alias("labels"),
        F.coalesce(F.array_max(spans.coverage), F.lit(0.0)).alias("score"),
    )


def _load_documents_with_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load documents and count words early so ``text`` can be pruned from an operator's last join."""
    docs = corpus.read(spark, data_dir, "documents")
    return docs.withColumn("n_words", texts.count_matches(texts.WORD, texts.text()))


def _n_chars() -> Column:
    return F.length("text").cast("bigint").alias("n_chars")


def _concat_labels(spans: Column) -> Column:
    return F.array_join(F.sort_array(F.array_distinct(spans.label)), ",")
