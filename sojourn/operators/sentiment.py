"""Review sentiment scoring with a lexicon of ``(word, polarity, intensity)`` rows.

A mention is an occurrence of a word with non-zero polarity. If the preceding word has a lexicon
intensity other than 1, it acts as a modifier and scales the score, clamped to -1..1. A negation
directly before the word or its modifier multiplies the score by -0.5. A text's polarity is the
mean score of its mentions. Scores are computed row by row in the JVM.
"""

from collections.abc import Callable, Mapping, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sojourn.functions.columns import with_pushdown_barrier
from sojourn.functions.dates import month_start, utc_date
from sojourn.functions.literals import nested_literal
from sojourn.functions.text import digest, is_negation, words
from sojourn.operators.joins import lookup

LABELS = ("positive", "neutral", "negative")
# Maximum absolute polarity that is labelled neutral.
NEUTRAL_BAND = 0.1
NEGATION_FACTOR = -0.5
# Lexicons of up to this many words are inlined in the query plan. Larger ones are joined.
MAX_INLINE_WORDS = 5_000
# Minimum review count and mean rating shift for a word to be a lexicon candidate.
MIN_REVIEWS, MIN_SHIFT = 20, 0.5
# Lower-case keywords that match a sentence to each topic.
TOPICS = {
    "room": ("room", "bed", "bathroom", "shower", "suite"),
    "food": ("breakfast", "dinner", "buffet", "café"),
    "staff": ("staff", "service", "desk", "host", "housekeeping"),
    "facilities": ("pool", "spa", "garden", "lift"),
    "location": ("location", "view", "beach", "neighbourhood"),
}

_BUCKETS_TYPE = "array<map<string,struct<polarity:double,intensity:double>>>"


def label(polarity: Column, threshold: float = NEUTRAL_BAND) -> Column:
    """Return ``positive`` above ``threshold``, ``negative`` below ``-threshold``, else ``neutral``."""
    positive, neutral, negative = LABELS
    return (
        F.when(polarity > threshold, positive)
        .when(polarity < -threshold, negative)
        .otherwise(neutral)
    )


def rating_to_label(rating: Column) -> Column:
    """Map a star rating to a sentiment label, treating three stars as neutral."""
    return label(rating - 3, threshold=0)


def with_mentions(
    reviews: DataFrame, lexicon: DataFrame, inline_words: int = MAX_INLINE_WORDS
) -> DataFrame:
    """Add ``mentions``, an array of structs with ``word``, ``score`` and ``negated`` fields."""
    tokenized, lookup_entry = _tokenize_reviews(
        reviews, words(F.col("review_text")), lexicon, inline_words
    )
    mentions = with_pushdown_barrier(_extract_mentions(lookup_entry))
    return tokenized.withColumn("mentions", mentions).drop("_words", "_own")


def _tokenize_reviews(
    reviews: DataFrame, tokens: Column, lexicon: DataFrame, inline_words: int
) -> tuple[DataFrame, Callable[[Column], Column]]:
    """Return the reviews with their tokens in ``_words``, and a lexicon lookup function."""
    lexicon = lexicon.select("word", F.struct("polarity", "intensity").alias("entry"))
    entries = lexicon.withColumn("hash", F.hash("word")).take(inline_words + 1)
    if len(entries) <= inline_words:
        # Spark map lookups are linear scans, so hash the words into many small buckets.
        buckets: list[dict] = [{} for _ in range(2 * len(entries) + 1)]
        for word, entry, word_hash in entries:
            buckets[word_hash % len(buckets)][word] = entry.asDict()
        hash_table = nested_literal(buckets, _BUCKETS_TYPE)
        tokenized = reviews.withColumn("_words", tokens)
        return (
            tokenized,
            lambda word: hash_table[F.pmod(F.hash(word), len(buckets))][word],
        )
    tokenized = _with_lexicon_entries(reviews, tokens, lexicon).withColumn(
        "_words", tokens
    )
    return tokenized, lambda word: F.col("_own")[word]


def _with_lexicon_entries(
    reviews: DataFrame, tokens: Column, lexicon: DataFrame
) -> DataFrame:
    """Add ``_own``, a map from the words in each review to their lexicon entries."""
    keyed = reviews.withColumn("_digest", digest(F.col("review_text")))
    review_words = keyed.select(
        "_digest", F.explode(F.array_distinct(tokens)).alias("word")
    )
    review_entries = (
        lookup(review_words, lexicon, "word", "inner")
        .groupBy("_digest")
        .agg(F.map_from_entries(F.collect_set(F.struct("word", "entry"))).alias("_own"))
    )
    return keyed.join(review_entries, "_digest", "left").drop("_digest")


def _extract_mentions(lookup_entry: Callable[[Column], Column]) -> Column:
    """Extract the scored mentions from a review's ``_words`` using the given lexicon lookup."""

    def build_mention(index: Column) -> Column:
        word = F.get("_words", index)
        previous_word = F.get("_words", index - 1)
        intensity = F.coalesce(lookup_entry(previous_word)["intensity"], F.lit(1.0))
        has_negated_modifier = is_negation(F.get("_words", index - 2)) & (
            intensity != 1
        )
        is_negated = is_negation(previous_word) | has_negated_modifier
        scaled = lookup_entry(word)["polarity"] * intensity
        clamped = F.greatest(F.least(scaled, F.lit(1.0)), F.lit(-1.0))
        score = clamped * F.when(is_negated, NEGATION_FACTOR).otherwise(1.0)
        return F.struct(
            word.alias("word"), score.alias("score"), is_negated.alias("negated")
        )

    indices = F.transform(
        "_words", lambda word, i: F.when(lookup_entry(word)["polarity"] != 0, i)
    )
    return F.transform(F.array_compact(indices), build_mention)


def score_reviews(
    reviews: DataFrame, lexicon: DataFrame, inline_words: int = MAX_INLINE_WORDS
) -> DataFrame:
    """Add each review's ``polarity`` (0 if it has no mentions) and its ``sentiment`` label.

    The mean is rounded to nine decimals so floating-point error cannot push it over a threshold.
    """
    return _with_sentiment_label(
        with_mentions(reviews, lexicon, inline_words), _mean_score()
    ).drop("mentions")


def _mean_score() -> Column:
    total = F.aggregate(
        "mentions", F.lit(0.0), lambda acc, mention: acc + mention["score"]
    )
    return F.round(total / F.greatest(F.size("mentions"), F.lit(1)), 9)


def score_by_word_list(
    reviews: DataFrame, lexicon: DataFrame, inline_words: int = MAX_INLINE_WORDS
) -> DataFrame:
    """Like ``score_reviews``, but average non-zero word polarities without modifiers or negation."""
    tokens = F.regexp_extract_all(F.lower("review_text"), F.lit(r"[\p{L}\p{N}_]+"), 0)
    tokenized, lookup_entry = _tokenize_reviews(reviews, tokens, lexicon, inline_words)
    polarities = F.filter(
        F.transform("_words", lambda w: lookup_entry(w)["polarity"]), lambda p: p != 0
    )
    mean = F.coalesce(
        F.try_divide(_compensated_sum("_found"), F.array_size("_found")), F.lit(0.0)
    )
    scored = _with_sentiment_label(
        tokenized.withColumn("_found", with_pushdown_barrier(polarities)), mean
    )
    return scored.drop("_words", "_own", "_found")


def _compensated_sum(array_col: str) -> Column:
    """Sum an array with compensated summation, so that word order does not affect the label."""

    def add(acc: Column, value: Column) -> Column:
        total = acc[0] + value
        increment = total - acc[0]
        return F.array(
            total, acc[1] + ((acc[0] - (total - increment)) + (value - increment))
        )

    return F.aggregate(
        array_col, F.array(F.lit(0.0), F.lit(0.0)), add, lambda acc: acc[0] + acc[1]
    )


def score_reviews_with_scorer(
    reviews: DataFrame, scorer: Callable[[str], float]
) -> DataFrame:
    """Like ``score_reviews``, but compute the polarity with a custom Python function.

    ``scorer`` runs on the executors on full texts, transferred in Arrow batches. Scores are
    clamped to -1..1, and a null text or missing score counts as 0.
    """

    @F.pandas_udf("double")
    def polarity(texts: pd.Series) -> pd.Series:
        return (
            texts.map(scorer, na_action="ignore")
            .astype("float64")
            .fillna(0.0)
            .clip(-1.0, 1.0)
        )

    return _with_sentiment_label(reviews, polarity("review_text"))


def _with_sentiment_label(reviews: DataFrame, polarity: Column) -> DataFrame:
    """Label the polarity before casting it to float, since a float 0.1 would exceed the threshold."""
    exact_polarity = F.col("polarity")
    return reviews.withColumn("polarity", polarity).withColumns(
        {"polarity": exact_polarity.cast("float"), "sentiment": label(exact_polarity)}
    )


def sentiment_distribution(scored: DataFrame) -> DataFrame:
    """Count the reviews for each sentiment label."""
    return scored.groupBy("sentiment").agg(F.count("*").alias("n_reviews"))


def polarity_by_rating(scored: DataFrame) -> DataFrame:
    """Return mean polarity and label counts per star rating, to validate sentiment against ratings."""
    return scored.groupBy("rating").agg(
        F.count("*").alias("n_reviews"),
        F.avg("polarity").alias("avg_polarity"),
        *(F.count_if(F.col("sentiment") == name).alias(f"n_{name}") for name in LABELS),
    )


def top_opinion_words(
    reviews: DataFrame, lexicon: DataFrame, top: int = 10
) -> DataFrame:
    """Return the ``top`` opinion words per rating by review count, with their mean scores.

    Each review's mentions are sorted and only the first occurrence of a word adds to its review
    count. This gives a distinct count without shuffling the text or a review key.
    """
    sorted_mentions = with_mentions(reviews, lexicon).withColumn(
        "all", F.sort_array("mentions")
    )

    def flag_first_occurrence(mention: Column, index: Column) -> Column:
        is_repeat = F.get("all", index - 1)["word"].eqNullSafe(mention["word"])
        return mention.withField("is_first", ~is_repeat)

    word_stats = (
        sorted_mentions.select(
            "rating", F.inline(F.transform("all", flag_first_occurrence))
        )
        .groupBy("rating", "word")
        .agg(
            F.count_if("is_first").alias("n_reviews"),
            F.count("*").alias("mentions"),
            F.count_if("negated").alias("negated"),
            F.avg("score").alias("avg_score"),
        )
    )
    rank = F.row_number().over(
        Window.partitionBy("rating").orderBy(F.desc("n_reviews"), "word")
    )
    return word_stats.select(
        "rating",
        rank.alias("word_rank"),
        "word",
        "n_reviews",
        "mentions",
        "negated",
        "avg_score",
    ).where(F.col("word_rank") <= top)


def rating_mismatches(scored: DataFrame) -> DataFrame:
    """Return reviews whose sentiment is the opposite of their rating, for manual inspection."""
    sentiment = F.col("sentiment")
    rating_label = rating_to_label(F.col("rating"))
    return scored.where(
        (sentiment != rating_label)
        & (sentiment != "neutral")
        & (rating_label != "neutral")
    )


def topic_sentiment(
    reviews: DataFrame, lexicon: DataFrame, topics: Mapping[str, Sequence[str]] = TOPICS
) -> DataFrame:
    """Aggregate sentence-level sentiment by topic and UTC month of ``landed_at``.

    A sentence ends at a full stop, exclamation mark, question mark or line feed. Only sentences
    that match a topic are scored, and the review's digest is shuffled instead of its text.
    """

    def match_topics(tokens: Column) -> Column:
        matches = (
            F.when(F.arrays_overlap(tokens, F.lit(list(keywords))), name)
            for name, keywords in topics.items()
        )
        return F.array_compact(F.array(*matches))

    text = F.col("review_text")
    month = month_start(utc_date("landed_at")).alias("landed_month")
    sentences = (
        reviews.select(digest(text).alias("review"), month, text)
        .withColumn("review_text", F.explode(F.split(text, "[.!?\n]")))
        .withColumn(
            "topics", F.explode(F.transform(F.array(words(text)), match_topics))
        )
        .where(F.size("topics") > 0)
    )
    is_positive, _, is_negative = (label(F.col("polarity")) == name for name in LABELS)
    return (
        with_mentions(sentences, lexicon)
        .withColumn("polarity", _mean_score())
        .withColumn("topic", F.explode("topics"))
        .groupBy("topic", "landed_month")
        .agg(
            F.count("*").alias("mentions"),
            F.count_distinct("review").alias("n_reviews"),
            F.count_if(is_positive).alias("n_positive"),
            F.count_if(is_negative).alias("n_negative"),
            F.avg("polarity").alias("avg_polarity"),
        )
    )


def word_ratings(reviews: DataFrame) -> DataFrame:
    """Return the number of reviews containing each word, and their mean rating."""
    word = F.explode(F.array_distinct(words(F.col("review_text")))).alias("word")
    by_word = reviews.select("rating", word).groupBy("word")
    return by_word.agg(
        F.count("*").alias("n_reviews"), F.avg("rating").alias("avg_rating")
    )


def lexicon_candidates(
    reviews: DataFrame,
    lexicon: DataFrame,
    min_reviews: int = MIN_REVIEWS,
    min_shift: float = MIN_SHIFT,
) -> DataFrame:
    """Find words missing from the lexicon whose reviews have unusually high or low ratings.

    ``rating_shift`` is the mean rating of those reviews minus the overall mean, in stars. A word
    qualifies with at least ``min_reviews`` reviews and an absolute shift of at least ``min_shift``.
    """
    known_words = lexicon.select("word", F.lit(True).alias("listed"))
    rating_shift = F.col("avg_rating") - reviews.agg(F.avg("rating")).scalar()
    return (
        word_ratings(reviews)
        .withColumn("rating_shift", rating_shift)
        .where(
            (F.col("n_reviews") >= min_reviews) & (F.abs("rating_shift") >= min_shift)
        )
        .join(known_words, "word", "left")
        .where(F.col("listed").isNull() & ~is_negation(F.col("word")))
        .drop("listed")
    )
