"""Queries on reviews and their sentiment."""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sojourn.operators import sentiment
from sojourn.plans import inputs, loads
from sojourn.plans.refresh.jobs import rebuild_from_landing
from sojourn.plans.reviews import jobs
from sojourn.plans.reviews.scorers import Scorer
from sojourn.plans.runs import Run
from sojourn.sources import dimensions, feeds

SECOND_RUN_FROM = datetime.datetime(2026, 1, 1, tzinfo=datetime.UTC)


def clean_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the curated reviews table from the raw review feed."""
    return jobs.publish_reviews(Run.in_scratch(spark, data_dir)).rows


def review_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the sentiment table with a polarity and label for each curated review."""
    return rebuild_from_landing(
        Run.in_scratch(spark, data_dir), "reviews_sentiment"
    ).rows


def review_sentiment_external_scorer(
    spark: SparkSession, data_dir: str, scorer: Scorer | None = None
) -> DataFrame:
    """Score curated reviews with the given Python scorer, defaulting to a simple word list."""
    reviews = inputs.reviews(spark, data_dir)
    if scorer is None:
        return sentiment.score_by_word_list(
            reviews, dimensions.sentiment_lexicon(spark)
        )
    return sentiment.score_reviews_with_scorer(reviews, scorer)


def sentiment_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count positive, neutral and negative reviews."""
    return sentiment.sentiment_distribution(inputs.scored_reviews(spark, data_dir))


def polarity_by_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean polarity and label counts per star rating."""
    return sentiment.polarity_by_rating(inputs.scored_reviews(spark, data_dir))


def top_opinion_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten opinion words by review count for each star rating."""
    lexicon = dimensions.sentiment_lexicon(spark, data_dir)
    return sentiment.top_opinion_words(inputs.reviews(spark, data_dir), lexicon)


def rating_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find reviews whose text sentiment contradicts their star rating."""
    mismatches = sentiment.rating_mismatches(inputs.scored_reviews(spark, data_dir))
    return mismatches.select("review_text", "rating", "polarity", "sentiment")


def lexicon_candidates(
    spark: SparkSession,
    data_dir: str,
    min_reviews: int = sentiment.MIN_REVIEWS,
    min_shift: float = sentiment.MIN_SHIFT,
) -> DataFrame:
    """Suggest words to add to the lexicon, based on the ratings of reviews containing them.

    A word must appear in at least ``min_reviews`` reviews (default 20) whose mean rating differs
    from the overall mean by at least ``min_shift`` stars (default 0.5). Set these to 1 and 0 to
    return every word missing from the lexicon.
    """
    reviews = inputs.reviews(spark, data_dir)
    lexicon = dimensions.sentiment_lexicon(spark, data_dir)
    return sentiment.lexicon_candidates(reviews, lexicon, min_reviews, min_shift)


def review_topic_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize monthly sentiment by topic: rooms, food, staff, facilities and location."""
    lexicon = dimensions.sentiment_lexicon(spark, data_dir)
    return sentiment.topic_sentiment(inputs.reviews(spark, data_dir), lexicon)


def publish_default_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the built-in lexicon and return it with each word's review count and mean rating."""
    run = Run.in_scratch(spark, data_dir)
    jobs.publish_reviews(run)
    return jobs.publish_default_vocabulary(run).reports["ratings"]


def incremental_review_sentiment(
    spark: SparkSession, data_dir: str, cut: datetime.datetime = SECOND_RUN_FROM
) -> DataFrame:
    """Build the sentiment table in two runs split at ``cut``, tagging rows with their run."""
    run = Run.in_scratch(spark, data_dir)
    table = jobs.update_review_sentiment(
        run, loads.split_at_cutoff(run.feed(feeds.REVIEWS), cut)
    ).table
    return table.read_numbered(table.writes(), "run_no").select(
        "review_text", "rating", "polarity", "sentiment", F.col("run_no").cast("int")
    )


def learn_review_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a text classifier and return each curated review's rating-based and predicted label."""
    run = Run.in_scratch(spark, data_dir)
    jobs.publish_reviews(run)
    return jobs.train_sentiment_model(run).rows
