"""Market dimension tables, with built-in defaults for Morocco.

To override a default, pass a directory that contains a feed or published table named
``destinations``, ``nationalities`` or ``sentiment_lexicon``.
"""

import logging
from importlib import resources

from pyspark.sql import DataFrame, SparkSession

from sojourn.functions.literals import create_literal_df
from sojourn.sources import feeds
from sojourn.sources.tables import Table

log = logging.getLogger(__name__)

# Name, relative popularity, base price per night, peak months, latitude and longitude.
DESTINATIONS = [
    ("Agadir", 15, 400, [6, 7, 8, 12], 30.4278, -9.5981),
    ("Casablanca", 8, 350, [5, 6, 9], 33.5731, -7.5898),
    ("Chefchaouen", 12, 300, [4, 5, 6, 9, 10], 35.1688, -5.2636),
    ("Essaouira", 10, 350, [6, 7, 8], 31.5085, -9.7595),
    ("Fes", 12, 380, [3, 4, 5, 10], 34.0331, -5.0003),
    ("Marrakech", 30, 450, [3, 4, 5, 9, 10, 11], 31.6295, -7.9811),
    ("Merzouga", 6, 500, [3, 4, 10, 11], 31.0801, -4.0133),
    ("Tanger", 7, 320, [6, 7, 8], 35.7595, -5.8340),
]

# Source markets and their percentage of all bookings.
NATIONALITIES = [
    ("Maroc", 30),
    ("France", 25),
    ("Espagne", 12),
    ("Royaume-Uni", 10),
    ("Allemagne", 8),
    ("Etats-Unis", 7),
    ("Belgique", 5),
    ("Autre", 3),
]

# Intensifiers and diminishers, keyed by the multiplier they apply to the next word.
_MODIFIERS = {
    1.5: "absolutely exceptionally extremely incredibly totally utterly",
    1.3: "highly really so too truly very",
    0.8: "fairly pretty quite rather",
    0.5: "barely slightly somewhat",
}
INTENSITIES = {
    word: value for value, words in _MODIFIERS.items() for word in words.split()
}


def _read_polarities() -> dict[str, float]:
    text = (
        resources.files(__package__)
        .joinpath("opinion_words.txt")
        .read_text(encoding="utf-8")
    )
    groups = (
        paragraph.split() for paragraph in text.split("\n\n") if paragraph[0] != "#"
    )
    return {word: float(polarity) for polarity, *words in groups for word in words}


POLARITIES = _read_polarities()


def destinations(spark: SparkSession, directory: str | None = None) -> DataFrame:
    """Return one row per destination, with its popularity, price, peak months and coordinates."""
    return _read_or_default(spark, directory, feeds.DESTINATIONS, DESTINATIONS)


def nationalities(spark: SparkSession, directory: str | None = None) -> DataFrame:
    """Return one row per source market, with its relative frequency."""
    return _read_or_default(spark, directory, feeds.NATIONALITIES, NATIONALITIES)


def sentiment_lexicon(spark: SparkSession, directory: str | None = None) -> DataFrame:
    """Return one row per lowercase word, with its polarity and its multiplier for the next word."""
    entries = [(word, polarity, 1.0) for word, polarity in POLARITIES.items()]
    entries += [(word, 0.0, intensity) for word, intensity in INTENSITIES.items()]
    return _read_or_default(spark, directory, feeds.SENTIMENT_LEXICON, entries)


def _read_or_default(
    spark: SparkSession,
    directory: str | None,
    feed: feeds.Feed,
    default_rows: list[tuple],
) -> DataFrame:
    if directory and (table := Table(spark, directory, feed.name)).is_published():
        return table.read()
    if directory and feeds.has_feed(spark, directory, feed):
        return feeds.read_feed(spark, directory, feed)
    log.info("Using the built-in %s.", feed.name)
    return create_literal_df(spark, default_rows, feed.columns)
