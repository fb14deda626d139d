"""Column expressions for tokenization, hashing and ID formatting."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_WORD = r"\p{L}++(?:'\p{L}++)*+"
_CURLY_APOSTROPHE = "’"


def words(text: Column) -> Column:
    """Tokenize text into lowercase words: runs of letters, allowing single internal apostrophes.

    Lowercasing is done last, since it can add a combining mark that would split a word.
    """
    normalized = F.replace(
        F.coalesce(text, F.lit("")), F.lit(_CURLY_APOSTROPHE), F.lit("'")
    )
    return F.transform(
        F.regexp_extract_all(normalized, F.lit(_WORD), 0), lambda word: F.lower(word)
    )


def is_negation(word: Column) -> Column:
    """Check whether a lowercase word is "no", "not" or "never", or ends in "n't". False if null."""
    return (word.isin("no", "not", "never") | word.endswith("n't")).eqNullSafe(True)


def digest(text: Column) -> Column:
    """Return the SHA-256 digest, a 32-byte key that can be shuffled instead of the full text."""
    return F.unhex(F.sha2(text, 256))


def format_id(prefix: str, number: Column, width: int) -> Column:
    """Format a prefix and a number zero-padded to ``width``. Longer numbers are not truncated."""
    digits = number.cast("string")
    return F.concat(
        F.lit(prefix), F.repeat(F.lit("0"), width - F.length(digits)), digits
    )
