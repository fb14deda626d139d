"""Tests for lexicon scoring, external scorers and the sentiment model trained on ratings."""

from collections import Counter
from itertools import islice, product
from string import ascii_lowercase

import pytest
from pyspark.sql import functions as F

from sojourn.operators import sentiment, sentiment_model
from sojourn.plans import inputs
from sojourn.plans.reviews import jobs, queries
from sojourn.plans.reviews.scorers import word_list_polarity
from sojourn.plans.runs import Run
from sojourn.sources import dimensions
from tests.helpers import assert_same_rows, to_tuples


def make_reviews(spark, texts):
    """Create a DataFrame of synthetic reviews from the given texts."""
    return spark.createDataFrame([(text,) for text in texts], "review_text string")


@pytest.fixture
def lexicon(spark, awkward_dir):
    return dimensions.sentiment_lexicon(spark, awkward_dir)


@pytest.mark.parametrize(
    "inline_words", [sentiment.MAX_INLINE_WORDS, 0], ids=["inline", "joined"]
)
def test_modifiers_and_negations(spark, lexicon, inline_words):
    expected = {
        "GOOD": 0.7,
        "slightly good": 0.35,
        "very good": 1.0,
        "not good": -0.35,
        "isn’t very good": -0.5,
        "never... bad": 0.45,
        "not a good room": 0.7,
        "very not good": -0.35,
        "not very very good": 1.0,
        "pretty good": (0.25 + 0.84) / 2,
        "good, good and bad": 0.5 / 3,
        "a room": 0.0,
        None: 0.0,
    }
    scored = sentiment.score_reviews(
        make_reviews(spark, expected), lexicon, inline_words
    )
    assert dict(scored.select("review_text", "polarity").collect()) == pytest.approx(
        expected
    )


def test_polarity_at_threshold_is_neutral(spark, lexicon):
    scored = sentiment.score_reviews(
        make_reviews(spark, ["okay", "okay okay okay"]), lexicon
    )
    assert to_tuples(scored.select("sentiment")) == [("neutral",)] * 2
    labels = (sentiment.label(F.lit(value)) for value in (-0.11, -0.1, 0.0, 0.1, 0.11))
    expected = ("negative", "neutral", "neutral", "neutral", "positive")
    assert tuple(spark.range(1).select(*labels).first()) == expected


def test_long_text_is_scored_without_truncation(spark, lexicon):
    scored = sentiment.score_reviews(
        make_reviews(spark, ["a room " * 200_000 + "bad"]), lexicon
    )
    assert scored.first().sentiment == "negative"


def test_joined_and_inline_lexicons_produce_same_scores(spark, sample_dir):
    reviews = inputs.reviews(spark, sample_dir).select("review_text")
    lexicon = dimensions.sentiment_lexicon(spark, sample_dir)
    joined = sentiment.score_reviews(reviews, lexicon, inline_words=10)
    assert_same_rows(
        to_tuples(joined),
        to_tuples(sentiment.score_reviews(reviews, lexicon)),
        tolerance=0,
    )


def test_default_lexicon_polarity_increases_with_rating(spark, sample_dir):
    reviews = inputs.reviews(spark, sample_dir)
    scored = sentiment.score_reviews(reviews, dimensions.sentiment_lexicon(spark))
    means = [
        row.avg_polarity
        for row in sorted(sentiment.polarity_by_rating(scored).collect())
    ]
    assert means == sorted(means)
    assert means[0] < -0.1 < 0.1 < means[-1]


def test_external_scorer_scores_full_text_of_every_review(spark, sample_dir):
    rows = queries.review_sentiment_external_scorer(spark, sample_dir).collect()
    assert len(rows) == inputs.reviews(spark, sample_dir).count()
    for row in rows:
        polarity = word_list_polarity(row.review_text)
        assert row.polarity == pytest.approx(polarity)
        assert (row.sentiment == "neutral") == (abs(polarity) <= 0.1)


def test_native_word_list_scorer_matches_python_udf(spark, awkward_dir):
    native_scores = queries.review_sentiment_external_scorer(spark, awkward_dir)
    assert (
        "EvalPython"
        not in native_scores._jdf.queryExecution().executedPlan().toString()
    )
    udf_scores = queries.review_sentiment_external_scorer(
        spark, awkward_dir, word_list_polarity
    )
    columns = ("review_text", "polarity", "sentiment")
    assert native_scores.dtypes == udf_scores.dtypes
    assert_same_rows(
        to_tuples(native_scores.select(*columns)),
        to_tuples(udf_scores.select(*columns)),
    )


def test_external_scores_are_clamped_and_default_to_zero(spark):
    raw_scores = {
        "huge": 7,
        "edge": 0.1,
        "none": None,
        "nan": float("nan"),
        "low": -0.2,
    }
    scored = sentiment.score_reviews_with_scorer(
        make_reviews(spark, [*raw_scores, None]), raw_scores.get
    )
    expected = [
        ("huge", 1.0, "positive"),
        ("edge", 0.1, "neutral"),
        ("low", -0.2, "negative"),
    ]
    expected += [(text, 0.0, "neutral") for text in ("none", "nan", None)]
    assert_same_rows(to_tuples(scored), expected, tolerance=1e-7)


def test_trained_model_beats_majority_class_baseline(spark, sample_dir, tmp_path):
    run = Run(spark, sample_dir, str(tmp_path))
    reviews = jobs.publish_reviews(run)
    published = jobs.train_sentiment_model(run)
    rows = published.rows.collect()
    held_out = [row for row in rows if row.held_out]
    [(majority_class, _)] = Counter(
        r.rated_sentiment for r in rows if not r.held_out
    ).most_common(1)
    baseline = sum(row.rated_sentiment == majority_class for row in held_out) / len(
        held_out
    )
    accuracy = sum(r.rated_sentiment == r.predicted_sentiment for r in held_out) / len(
        held_out
    )
    assert len(rows) == reviews.row_count
    assert all(row.held_out == (len(row.review_text) % 5 == 0) for row in rows)
    assert accuracy > baseline + 0.1
    assert tuple(published.reports["held_out"].first()) == (
        len(held_out),
        pytest.approx(accuracy),
    )

    loaded_model = jobs.load_sentiment_model(run)
    predicted = sentiment_model.predict(
        loaded_model, reviews.rows.select("review_text")
    )
    assert dict(predicted.collect()) == {
        row.review_text: row.predicted_sentiment for row in rows
    }


@pytest.mark.parametrize(
    ("trained_on", "answer"), [([], "neutral"), ([5], "positive"), ([1, 2], "negative")]
)
def test_held_out_ratings_are_excluded_from_training(spark, trained_on, answer):
    rows = [("lovely riad", rating, 11) for rating in trained_on] + [
        ("lovely riad", 4, 15)
    ] * 9
    reviews = spark.createDataFrame(
        rows, "review_text string, rating int, review_length int"
    )
    targets = sentiment_model.with_targets(reviews)
    predicted = sentiment_model.predict(sentiment_model.train(targets), targets)
    assert {row.predicted_sentiment for row in predicted.collect()} == {answer}


def test_rare_predictive_word_is_retained_in_large_vocabulary(spark):
    filler_text = " ".join(
        map("".join, islice(product(ascii_lowercase, repeat=4), 60_000))
    )
    rows = [(filler_text, rating, 11) for rating in (1, 5) for _ in range(4)]
    rows += [("bedbugs", 1, 11)] * 3 + [("hotel", 5, 11)] * 4
    reviews = spark.createDataFrame(
        rows, "review_text string, rating int, review_length int"
    )
    model = sentiment_model.train(sentiment_model.with_targets(reviews))
    predicted = sentiment_model.predict(
        model, make_reviews(spark, ["bedbugs", "unheard"])
    )
    assert dict(predicted.collect()) == {"bedbugs": "negative", "unheard": "positive"}
