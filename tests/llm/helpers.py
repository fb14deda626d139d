"""Helpers for small test corpora. All text in this test package is synthetic."""

import random
from collections import Counter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Names that could collide with the operators' internal columns.
CLASHING_COLUMNS = (
    "key",
    "row",
    "found",
    "doc",
    "digest",
    "words",
    "start",
    "n",
    "_salt",
    "others",
    "a.b",
)


def make_documents(spark: SparkSession, rows) -> DataFrame:
    return spark.createDataFrame(list(rows), "doc_id bigint, text string")


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit(name) for name in CLASHING_COLUMNS})


def assert_clashing_columns_kept(rows) -> None:
    assert {tuple(row[name] for name in CLASHING_COLUMNS) for row in rows} == {
        CLASHING_COLUMNS
    }


def generate_text(seed: int, n_words: int) -> str:
    """Generate random words of one to four syllables, different for each seed."""
    rng = random.Random(seed)
    syllables = [
        consonant + vowel for consonant in "bdfgklmnprstv" for vowel in "aeiou"
    ]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def replace_random_words(text: str, seed: int, n_edits: int) -> str:
    """Replace ``n_edits`` randomly chosen words with new ones."""
    rng, tokens = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(tokens)), n_edits):
        tokens[index] = f"x{generate_text(rng.getrandbits(32), 2).replace(' ', '')}"
    return " ".join(tokens)


def assert_same(actual, expected) -> None:
    """Assert that rows match, ignoring order."""
    assert Counter(map(repr, actual)) == Counter(map(repr, expected))


def spans_to_tuples(spans) -> list[tuple]:
    return [tuple(span) for span in spans]
