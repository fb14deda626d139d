"""Parse CSV text in a string column into records and fields.

``from_csv`` takes one record and a schema known in advance. These expressions take a whole file
and preserve each record's field count, as needed to match headers and flag malformed records.

A record ends with LF or CRLF. A field may be enclosed in double quotes, and can then contain
separators, line breaks and doubled quotes. All quantifiers are possessive, so long fields cannot
overflow the regex engine's stack.
"""

import re
from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

_QUOTED = r'"(?:[^"]++|"")*+"'


def _record_pattern(separator: str) -> str:
    separator = re.escape(separator)
    field = rf"(?:{_QUOTED})?+(?:[^{separator}\r\n]++|\r(?!\n))*+"
    return rf"\G(?:\A\x{{FEFF}})?+(?:\r?\n)*+(?!\z)({field}(?:{separator}{field})*+)"


def records(text: Column, separator: str) -> Column:
    """Split a file into records, header first, skipping any byte-order mark and empty lines."""
    return F.regexp_extract_all(text, F.lit(_record_pattern(separator)), 1)


def first_record(text: Column, separator: str) -> Column:
    """Extract the header record without splitting the rest of the file."""
    return F.regexp_extract(text, _record_pattern(separator), 1)


def fields(record: Column, separator: str) -> Column:
    """Split a record into fields, stripping enclosing quotes and unescaping doubled quotes."""
    escaped_sep = re.escape(separator)
    pattern = rf"((?:{_QUOTED})?+[^{escaped_sep}]*+){escaped_sep}"
    raw_fields = F.regexp_extract_all(
        F.concat(record, F.lit(separator)), F.lit(pattern), 1
    )
    return F.when(record.contains('"'), F.transform(raw_fields, _unquote)).otherwise(
        F.split(record, escaped_sep)
    )


def ends_inside_quotes(record: Column, separator: str) -> Column:
    """Check whether the record has an unterminated quoted field."""
    escaped_sep = re.escape(separator)
    pattern = (
        rf'\A(?:(?:{_QUOTED}|(?!"))[^{escaped_sep}]*+{escaped_sep})*+(?!{_QUOTED})"'
    )
    return record.contains('"') & record.rlike(pattern)


def apply_with_separator(
    function: Callable[[Column, str], Column],
    value: Column,
    separator: Column,
    candidate_separators: Iterable[str],
) -> Column:
    """Apply one of the functions above with a per-row ``separator``."""
    default_sep, *other_seps = dict.fromkeys(candidate_separators)
    result = function(value, default_sep)
    for other_sep in other_seps:
        result = F.when(separator == other_sep, function(value, other_sep)).otherwise(
            result
        )
    return result


def _unquote(field: Column) -> Column:
    unquoted = F.replace(
        F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.like('"%"'), unquoted).otherwise(field)
