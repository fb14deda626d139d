"""Detect license text in documents by diagonal voting, using built-in Spark functions.

A word n-gram at position ``p`` in a document and offset ``o`` in a template votes for the diagonal
``p - o``. An exact match puts all its votes on one diagonal, and each inserted or deleted word
shifts later votes to an adjacent one. See Pearson and Lipman, "Improved tools for biological
sequence comparison", 1988. Only votes are shuffled, never document text.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sojourn.functions.literals import create_literal_df
from sojourn.llm import texts
from sojourn.llm.frames import join_results
from sojourn.llm.license_templates import TEMPLATES, Template
from sojourn.operators.joins import lookup


def scan_licenses(
    docs: DataFrame, templates: Sequence[Template] = TEMPLATES, ngram_size: int = 3
) -> DataFrame:
    """Add ``license_spans``, an array of template matches sorted by position.

    Each match has zero-based ``first_word`` and ``last_word`` positions, the ``template`` index in
    ``templates``, its ``label`` and ``coverage``: the matched word count divided by the template or
    span length, whichever is greater. Case and punctuation are ignored, and matches may overlap.
    Documents without matches, including those with null or empty text, get an empty array.
    """
    template_ngrams = _build_template_ngrams(docs.sparkSession, templates, ngram_size)
    spans = _verified(
        _merge_nearby_diagonals(
            _group_by_diagonal(_match_ngrams(docs, template_ngrams))
        )
    )
    span_struct = F.struct("first_word", "last_word", "template", "label", "coverage")
    doc_spans = spans.groupBy("doc").agg(
        F.sort_array(F.collect_list(span_struct)).alias("spans")
    )

    def build_columns(result: Column) -> dict[str, Column]:
        return {"license_spans": F.coalesce(result.spans, F.array())}

    return join_results(docs, texts.document_key(), doc_spans, build_columns)


def _build_template_ngrams(
    spark: SparkSession, templates: Sequence[Template], n: int
) -> DataFrame:
    """Return one row per template n-gram. A template under ``n`` words yields a single n-gram."""
    schema = {
        "number": "int",
        "label": "string",
        "text": "string",
        "min_coverage": "double",
    }
    df = create_literal_df(
        spark, [(i, *template) for i, template in enumerate(templates)], schema
    )
    tokenized = df.withColumn("words", texts.words(texts.text()))
    metadata = F.struct(
        "number", "label", "min_coverage", F.size("words").alias("length")
    )
    return texts.explode_ngrams(tokenized, F.least(F.size("words"), F.lit(n))).select(
        F.xxhash64("gram").alias("hash"),
        F.col("gram").alias("expected"),
        F.col("position").alias("offset"),
        metadata.alias("about"),
    )


def _match_ngrams(docs: DataFrame, template_ngrams: DataFrame) -> DataFrame:
    lengths = [
        row[0]
        for row in template_ngrams.select(F.size("expected")).distinct().collect()
    ]
    doc_ngrams = texts.explode_ngrams(texts.tokenize_documents(docs), lengths).drop(
        "words"
    )
    hashed = doc_ngrams.withColumn("hash", F.xxhash64("gram"))
    return lookup(hashed, template_ngrams, "hash", "inner").filter(
        _same_words("gram", "expected")
    )


def _same_words(ngram_col: str, expected_col: str) -> Column:
    """Compare n-grams element-wise to rule out hash collisions.

    A plain equality would make the word arrays part of the join key.
    """
    return F.forall(
        F.zip_with(ngram_col, expected_col, lambda a, b: a == b), lambda equal: equal
    )


def _group_by_diagonal(votes: DataFrame) -> DataFrame:
    """Collect the matched template word offsets for each diagonal."""
    offsets = F.sequence("offset", F.col("offset") + F.size("expected") - 1)
    diagonal = (F.col("position") - F.col("offset")).alias("diagonal")
    exploded = votes.select("doc", "about", diagonal, F.explode(offsets).alias("word"))
    return exploded.groupBy("doc", "about", "diagonal").agg(
        F.collect_set("word").alias("matched")
    )


def _merge_nearby_diagonals(diagonals: DataFrame) -> DataFrame:
    """Merge nearby diagonals into a band around each local maximum in vote count.

    The band radius is the number of template words allowed to be missing, or zero if a full match
    is required. The number of diagonals per band is therefore bounded regardless of text length.
    """
    radius = F.floor(
        (1 - F.col("about.min_coverage")) * F.col("about.length") + 1e-9
    ).cast("int")
    band_centre = F.explode(
        F.sequence(F.col("diagonal") - radius, F.col("diagonal") + radius)
    )
    vote = F.struct(F.size("matched").alias("votes"), "diagonal", "matched")
    bands = (
        diagonals.select(
            "doc", "about", vote.alias("vote"), band_centre.alias("centre")
        )
        .groupBy("doc", "about", "centre")
        .agg(F.collect_list("vote").alias("band"))
    )
    return bands.filter(F.array_max("band").diagonal == F.col("centre"))


def _verified(bands: DataFrame) -> DataFrame:
    """Return spans for bands that meet ``min_coverage`` of both the template and document span."""
    doc_positions = F.flatten(
        F.transform(
            "band", lambda vote: F.transform(vote.matched, lambda o: o + vote.diagonal)
        )
    )
    with_positions = bands.withColumn("positions", F.array_distinct(doc_positions))
    first = F.array_min("positions")
    last = F.array_max("positions")
    n_matched = F.least(
        F.size("positions"), F.size(F.array_distinct(F.flatten("band.matched")))
    )
    coverage = n_matched / F.greatest("about.length", last - first + 1)
    return with_positions.filter(coverage >= F.col("about.min_coverage")).select(
        "doc",
        first.cast("bigint").alias("first_word"),
        last.cast("bigint").alias("last_word"),
        F.col("about.number").alias("template"),
        "about.label",
        coverage.alias("coverage"),
    )
