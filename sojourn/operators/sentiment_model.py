"""A sentiment classifier trained on star ratings, for labelling reviews without a lexicon.

The model is multinomial naive Bayes over a review's distinct words, where a word shortly after a
negation is treated as a separate term. It is stored as a table with one row per training term, so
training is a single aggregation and the vocabulary size is unbounded.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sojourn import scratch
from sojourn.functions.text import digest, is_negation, words
from sojourn.operators.joins import lookup, skew_aware_left_join
from sojourn.operators.sentiment import rating_to_label

# Ties resolve to the first class, so a model with no training data predicts neutral.
CLASSES = ["neutral", "negative", "positive"]
# Pseudo-count added to every term without favouring any class, so rare terms carry little weight.
SMOOTHING = 10.0
HOLD_OUT_EVERY = 5

# This term is added to every text, so its weights are the class priors.
_BIAS_TERM = ""


def with_targets(reviews: DataFrame) -> DataFrame:
    """Add the ``rated_sentiment`` label derived from the rating, and the ``held_out`` flag."""
    rating_label = rating_to_label(F.col("rating"))
    is_held_out = F.col("review_length") % HOLD_OUT_EVERY == 0
    return reviews.withColumns(
        {"rated_sentiment": rating_label, "held_out": is_held_out}
    )


def train(labelled_reviews: DataFrame) -> DataFrame:
    """Compute the per-class log weights of each ``term``, excluding held-out rows."""
    terms = _extract_terms(
        labelled_reviews.filter(~F.col("held_out")), F.col("rated_sentiment")
    )
    class_counts = (
        F.count_if(F.col("rated_sentiment") == name).alias(name) for name in CLASSES
    )
    term_counts = scratch.checkpoint(
        terms.groupBy("term").agg(F.count("*").alias("n"), *class_counts)
    )
    totals = [
        (total or 0) + 1 for total in term_counts.agg(*map(F.sum, CLASSES)).first()
    ]

    def log_weight(class_name: str, class_share: float) -> Column:
        lift = (F.col(class_name) / class_share + SMOOTHING) / (F.col("n") + SMOOTHING)
        prior = F.when(F.col("term") == _BIAS_TERM, F.col(class_name) + 1)
        return F.log(prior.otherwise(lift)).alias(class_name)

    return term_counts.select(
        "term", *(log_weight(c, n / sum(totals)) for c, n in zip(CLASSES, totals))
    )


def predict(model: DataFrame, reviews: DataFrame) -> DataFrame:
    """Add the model's label for each text as ``predicted_sentiment``."""
    keyed = reviews.withColumn("_digest", digest(F.coalesce("review_text", F.lit(""))))
    scores = (
        lookup(_extract_terms(keyed, F.col("_digest")), model, "term", "inner")
        .groupBy("_digest")
        .agg(F.array(*map(F.sum, CLASSES)).alias("_scores"))
    )
    best_index = F.coalesce(
        F.array_position("_scores", F.array_max("_scores")) - 1, F.lit(0)
    )
    return (
        skew_aware_left_join(keyed, scores, ["_digest"])
        .withColumn(
            "predicted_sentiment", F.get(F.lit(CLASSES), best_index.cast("int"))
        )
        .drop("_digest", "_scores")
    )


def held_out_accuracy(predictions: DataFrame) -> DataFrame:
    """Return the number of held-out reviews and the model's accuracy on them."""
    is_correct = F.col("predicted_sentiment") == F.col("rated_sentiment")
    return predictions.filter("held_out").agg(
        F.count("*").alias("n_reviews"), F.avg(is_correct.cast("int")).alias("accuracy")
    )


def _extract_terms(reviews: DataFrame, passthrough_col: Column) -> DataFrame:
    """Explode texts into distinct terms, prefixing ``not`` to the two words after a negation."""

    def to_term(word: Column, index: Column) -> Column:
        is_negated = is_negation(F.get("_words", index - 1)) | is_negation(
            F.get("_words", index - 2)
        )
        return F.when(is_negated, F.concat(F.lit("not "), word)).otherwise(word)

    terms = F.array_union(F.transform("_words", to_term), F.lit([_BIAS_TERM]))
    tokenized = reviews.withColumn("_words", words(F.col("review_text")))
    return tokenized.select(passthrough_col, F.explode(terms).alias("term"))
