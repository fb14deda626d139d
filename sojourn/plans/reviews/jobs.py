"""Jobs that build the review tables and label their sentiment."""

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sojourn.functions.text import digest
from sojourn.operators import cleaning, sentiment, sentiment_model
from sojourn.plans import loads
from sojourn.plans.reviews.scorers import Scorer, word_list_polarity
from sojourn.plans.runs import Published, Run
from sojourn.sources import dimensions, feeds


def publish_reviews(run: Run) -> Published:
    """Rebuild ``reviews`` from the full review feed and publish the landed lexicon, if any."""
    run.carry_over(feeds.SENTIMENT_LEXICON)
    return run.publish("reviews", cleaning.clean_reviews(run.feed(feeds.REVIEWS)))


def publish_review_sentiment(run: Run) -> Published:
    """Rebuild ``reviews_sentiment`` from curated reviews and the landing directory's lexicon."""
    lexicon = dimensions.sentiment_lexicon(run.spark, run.landing)
    scored = sentiment.score_reviews(run.table("reviews").read(), lexicon)
    return _with_sentiment_reports(run.publish("reviews_sentiment", scored))


def publish_default_vocabulary(run: Run) -> Published:
    """Rebuild ``default_lexicon`` and report the ratings of reviews containing each word.

    This lexicon is the fallback when the landing directory has none. To customize it, add an
    edited copy of the table to the landing directory as ``sentiment_lexicon``.
    """
    published = run.publish("default_lexicon", dimensions.sentiment_lexicon(run.spark))
    word_stats = sentiment.word_ratings(run.table("reviews").read())
    lexicon_ratings = published.rows.join(word_stats, "word", "left").fillna(
        {"n_reviews": 0}
    )
    return published.with_reports(ratings=lexicon_ratings)


def publish_external_sentiment(
    run: Run, scorer: Scorer = word_list_polarity
) -> Published:
    """Rebuild ``reviews_sentiment`` using a Python scorer instead of the lexicon."""
    scored = sentiment.score_reviews_with_scorer(run.table("reviews").read(), scorer)
    return _with_sentiment_reports(run.publish("reviews_sentiment", scored))


def update_review_sentiment(
    run: Run, deliveries: Sequence[DataFrame] = ()
) -> Published:
    """Score and append reviews whose text is not yet in ``reviews_sentiment``.

    The table is append-only. If ``deliveries`` is empty, the full feed is processed as one batch.
    """
    lexicon = dimensions.sentiment_lexicon(run.spark, run.landing)
    for batch in deliveries or [run.feed(feeds.REVIEWS)]:
        add_new_reviews(run, batch, lexicon)
    return _with_sentiment_reports(run.published(run.table("reviews_sentiment")))


def add_new_reviews(run: Run, batch: DataFrame, lexicon: DataFrame) -> None:
    """Clean a batch, score only the new review texts and append them to ``reviews_sentiment``."""
    table = run.table("reviews_sentiment")
    index = run.table("review_digests")
    dedup_key = digest(F.col("review_text"))
    new_rows = loads.filter_new_rows_by_index(
        table, index, cleaning.clean_reviews(batch), dedup_key
    )
    table.add(sentiment.score_reviews(new_rows, lexicon))


def train_sentiment_model(run: Run) -> Published:
    """Train a sentiment model on rating labels, save it and rebuild ``reviews_learned_sentiment``.

    The model is saved first and its ID is recorded as the table's write label, so an interrupted
    run leaves both the previous table and its matching model active.
    """
    labelled_reviews = sentiment_model.with_targets(run.table("reviews").read())
    model_id = uuid.uuid4().hex
    sentiment_model.train(labelled_reviews).write.parquet(_model_path(run, model_id))
    model = run.spark.read.parquet(_model_path(run, model_id))
    table = run.table("reviews_learned_sentiment")
    columns = ("review_text", "rated_sentiment", "held_out", "predicted_sentiment")
    table.publish(
        sentiment_model.predict(model, labelled_reviews).select(*columns),
        label=model_id,
    )
    published = run.published(table)
    return published.with_reports(
        held_out=sentiment_model.held_out_accuracy(published.rows)
    )


def publish_predicted_sentiment(run: Run) -> Published:
    """Rebuild ``reviews_predicted_sentiment`` by applying the saved model to current reviews."""
    predictions = sentiment_model.predict(
        load_sentiment_model(run), run.table("reviews").read()
    )
    return run.publish("reviews_predicted_sentiment", predictions)


def load_sentiment_model(run: Run) -> DataFrame:
    """Load the model from the last successful ``train_sentiment_model`` run for inference."""
    writes = run.table("reviews_learned_sentiment").writes()
    if not writes:
        raise FileNotFoundError(
            f"No sentiment model has been trained in {run.curated}."
        )
    return run.spark.read.parquet(_model_path(run, writes[0].label))


def _model_path(run: Run, model_id: str) -> str:
    return f"{run.curated}/sentiment_models/{model_id}"


def _with_sentiment_reports(published: Published) -> Published:
    return published.with_reports(
        distribution=sentiment.sentiment_distribution(published.rows).orderBy(
            "sentiment"
        ),
        by_rating=sentiment.polarity_by_rating(published.rows).orderBy("rating"),
    )
