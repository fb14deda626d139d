"""URL host and path extraction. Both are empty if the input is null or has no ``://``."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from sojourn.llm.texts import ascii_lower

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)"


def host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, between the first ``://`` and any path, query or fragment."""
    return ascii_lower(
        F.regexp_extract(F.coalesce(url, F.lit("")), _URL_PARTS_PATTERN, 1)
    )


def path(url: Column) -> Column:
    """Extract the path, excluding any query string or fragment."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), _URL_PARTS_PATTERN, 2)
