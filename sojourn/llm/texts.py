"""Words of texts and identities of documents, as built-in expressions."""

import string
from collections.abc import Callable, Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A run of anything but ASCII white space.
TOKEN = r"[^\x20\x09-\x0D]+"
# A run of ASCII letters, digits and characters beyond ASCII.
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def text() -> Column:
    """The ``text`` column, with null as empty."""
    return F.coalesce("text", F.lit(""))


def text_digest() -> Column:
    """Sixteen bytes that the exact copies of a text share."""
    return F.unhex(F.substring(F.sha2(text(), 256), 1, 32))


def document_key() -> Column:
    """Tells documents apart even where ids repeat or are null. Repeated rows share it."""
    return F.struct("doc_id", F.xxhash64(text()).alias("text_hash"))


def ascii_lower(value: Column) -> Column:
    """Lower-case A to Z and nothing else, so that no result depends on a Unicode version."""
    by_letter = F.translate(value, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(F.length(value) == F.octet_length(value), F.lower(value)).otherwise(
        by_letter
    )


def words(value: Column) -> Column:
    """The lower-cased words of a text, without punctuation."""
    return F.regexp_extract_all(ascii_lower(value), F.lit(WORD), 0)


def count_matches(pattern: str, value: Column) -> Column:
    """The number of ``WORD`` or ``TOKEN`` matches in a text."""
    return F.regexp_count(value, F.lit(pattern)).cast("bigint")


def tokenize_documents(docs: DataFrame) -> DataFrame:
    """Each document's key, as ``doc``, and its ``words``."""
    return docs.select(document_key().alias("doc"), words(text()).alias("words"))


def explode_ngrams(rows: DataFrame, lengths: Column | Collection[int]) -> DataFrame:
    """One row per run of consecutive ``words`` of each length, as ``gram`` at ``position``."""
    if not isinstance(lengths, Column):
        lengths = F.explode(F.lit(sorted(lengths)).cast("array<int>"))
    length = F.col("_length")
    last = F.size("words") - length
    return (
        rows.withColumn("_length", lengths)
        .withColumn(
            "position",
            F.explode(F.when((length > 0) & (last >= 0), _inclusive_range(last))),
        )
        .withColumn("gram", F.slice("words", F.col("position") + 1, length))
        .drop("_length")
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with the value computed once, even if the body uses it inside a loop."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def _inclusive_range(last: Column) -> Column:
    return F.sequence(F.lit(0), last)
