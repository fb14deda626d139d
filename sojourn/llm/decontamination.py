"""Detect benchmark contamination with a prefix-filtered similarity join using built-in functions.

Each window of a benchmark item is represented as a set of shingles with offsets. A document span
that contains enough of that set must contain one of its rarest shingles, so only those are joined.
See Chaudhuri, Ganti and Kaushik, "A primitive operator for similarity joins", ICDE 2006.

The corpus is scanned once and is not shuffled for the search. A fixed-size Bloom filter keeps the
shingles that may occur in the benchmark, and all later steps process only those.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sojourn.llm import texts
from sojourn.llm.frames import (
    join_results,
    total_span_length,
    prefilter_by_keys,
    pack_extra_columns,
    collect_spans,
    restore_columns,
)
from sojourn.llm.workspace import Workspace, materialize


def find_overlap(
    docs: DataFrame,
    benchmark_df: DataFrame,
    window_words: int | None = 10,
    containment: float = 1.0,
    shingle_words: int = 5,
) -> DataFrame:
    """Add ``hit_spans`` (word ranges that match a benchmark window), ``n_hit`` and ``item_ids``.

    ``benchmark_df`` has ``item_id`` and ``text`` columns. A window is ``window_words`` consecutive
    words of an item, or the whole item if it is shorter or ``window_words`` is None. A document
    span of the same length matches if at least a ``containment`` fraction of the window's shingles
    occur at the same offsets; 1 requires an exact match. ``item_ids`` are distinct and sorted as
    strings.

    Documents and items without words never match. Items with a null ID can match but are omitted
    from ``item_ids``.
    """
    overlaps_df = _compute_overlaps(
        docs, benchmark_df, window_words, containment, shingle_words
    )

    def build_output_columns(overlap: Column) -> dict[str, Column]:
        spans = F.coalesce(overlap.spans, F.array())
        item_ids = F.coalesce(overlap.item_ids, F.array())
        return {
            "hit_spans": spans,
            "n_hit": total_span_length(spans),
            "item_ids": item_ids,
        }

    return join_results(
        docs, texts.document_key(), overlaps_df, build_output_columns, salts=1
    )


def drop_contaminated(
    docs: DataFrame, benchmark_df: DataFrame, **match_options
) -> DataFrame:
    """Drop the documents in which ``find_overlap`` finds a match. Adds no columns."""
    return restore_columns(
        find_overlap(pack_extra_columns(docs), benchmark_df, **match_options).filter(
            "n_hit = 0"
        ),
        docs,
    )


def _compute_overlaps(
    docs: DataFrame,
    benchmark_df: DataFrame,
    window_words: int | None,
    containment: float,
    shingle_words: int,
) -> DataFrame:
    if not 0 < containment <= 1:
        raise ValueError("The containment must be above 0 and at most 1.")
    with Workspace(docs.sparkSession) as workspace:
        windows_df = workspace.store(_build_item_windows(benchmark_df, window_words))
        window_shingles_df = workspace.store(
            _elements(windows_df, containment, shingle_words)
        )
        doc_shingles_df = workspace.store(
            _find_shingle_matches(docs, window_shingles_df)
        )
        candidates_df = _find_candidate_windows(
            doc_shingles_df,
            workspace.store(_prefixes(window_shingles_df, doc_shingles_df)),
        )
        matches_df = workspace.store(
            _verified(candidates_df, window_shingles_df, doc_shingles_df)
        )
        item_ids_df = (
            matches_df.join(windows_df.select("window", "item_id"), "window")
            .groupBy("doc")
            .agg(F.sort_array(F.collect_set("item_id")).alias("item_ids"))
        )
        return materialize(collect_spans(matches_df, "doc").join(item_ids_df, "doc"))


def _build_item_windows(benchmark_df: DataFrame, window_words: int | None) -> DataFrame:
    """Split each item into sliding word windows. Identical windows share a ``window`` key."""
    tokenized_df = benchmark_df.select(
        F.col("item_id").cast("string"), texts.words(texts.text()).alias("words")
    )
    windows_df = texts.explode_ngrams(
        tokenized_df, F.least(F.size("words"), F.lit(window_words).cast("int"))
    )
    window_key = F.unhex(F.substring(F.sha2(F.array_join("gram", " "), 256), 1, 32))
    return windows_df.select(
        window_key.alias("window"), "item_id", F.col("gram").alias("words")
    ).distinct()


def _elements(
    windows_df: DataFrame, containment: float, shingle_words: int
) -> DataFrame:
    """Explode distinct windows into shingles, with required match and allowed mismatch counts."""
    distinct_windows_df = windows_df.select("window", "words").distinct()
    n_shingles = F.size("words") - F.size("gram") + 1
    min_matches = F.ceil(n_shingles * F.lit(containment).cast("decimal(10, 9)"))
    return texts.explode_ngrams(
        distinct_windows_df, F.least(F.size("words"), F.lit(shingle_words))
    ).select(
        "window",
        F.size("words").alias("length"),
        min_matches.alias("needed"),
        (n_shingles - min_matches).alias("spare"),
        F.col("position").alias("offset"),
        F.size("gram").alias("k"),
        "gram",
        F.array_join("gram", " ").alias("shingle"),
    )


def _find_shingle_matches(docs: DataFrame, window_shingles_df: DataFrame) -> DataFrame:
    """Find all occurrences of benchmark shingles in the documents. May include false positives."""
    shingle_lengths = [
        row.k for row in window_shingles_df.select("k").distinct().collect()
    ]
    ngrams_df = texts.explode_ngrams(texts.tokenize_documents(docs), shingle_lengths)
    return prefilter_by_keys(ngrams_df, window_shingles_df.select("gram")).selectExpr(
        "doc", "size(words) AS n_words", "position", "array_join(gram, ' ') AS shingle"
    )


def _prefixes(window_shingles_df: DataFrame, doc_shingles_df: DataFrame) -> DataFrame:
    """Select each window's prefix: its ``spare + 1`` least frequent shingles in the corpus."""
    frequencies_df = window_shingles_df.join(
        doc_shingles_df.groupBy("shingle").count(), "shingle", "left"
    )
    by_frequency = Window.partitionBy("window").orderBy(
        F.asc_nulls_first("count"), "offset"
    )
    ranked_df = frequencies_df.withColumn("place", F.row_number().over(by_frequency))
    return ranked_df.filter("place <= spare + 1").select(
        "shingle", "window", "length", "offset"
    )


def _find_candidate_windows(
    doc_shingles_df: DataFrame, prefixes_df: DataFrame
) -> DataFrame:
    """Derive candidate start positions from prefix matches where the window fits the document."""
    return (
        doc_shingles_df.join(prefixes_df, "shingle")
        .withColumn("start", F.col("position") - F.col("offset"))
        .filter("start >= 0 AND start + length <= n_words")
        .select("doc", "start", "window")
        .distinct()
    )


def _verified(
    candidates_df: DataFrame, window_shingles_df: DataFrame, doc_shingles_df: DataFrame
) -> DataFrame:
    """Keep the candidates with enough exact shingle matches at the expected offsets."""
    return (
        candidates_df.join(window_shingles_df, "window")
        .withColumn("position", F.col("start") + F.col("offset"))
        .join(doc_shingles_df.distinct(), ["doc", "position", "shingle"])
        .groupBy("doc", "start", "window", "length", "needed")
        .count()
        .filter("count >= needed")
        .selectExpr("doc", "window", "start", "start + length AS end")
    )
