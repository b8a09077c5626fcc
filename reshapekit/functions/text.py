"""String expressions for tokenizing, line counting, regex matching and surrogate keys."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from reshapekit.functions.columns import ColumnOrName, as_column


def is_blank(line: ColumnOrName) -> Column:
    """Check whether a line is empty or only spaces. Blank lines are not treated as records."""
    return F.trim(as_column(line)) == ""


def split_tokens(text: ColumnOrName, separator: str) -> Column:
    """Split on a single-character separator, dropping only trailing empty tokens.

    An empty string yields one empty token; a string of only separators yields an empty array.
    """
    text = as_column(text)
    tokens = F.split(_strip_trailing_separators(text, separator), re.escape(separator))
    return F.when(text.isNotNull(), F.coalesce(tokens, F.array()))


def token_from_end(text: ColumnOrName, separator: str, n: int = 1) -> Column:
    """Return the ``n``-th token from the end, as split by :func:`split_tokens`.

    Falls back to the first token if there are fewer than ``n``, or NULL if there are none.
    """
    if n < 1:
        raise ValueError(f"n counts from 1, but is {n}.")
    last_tokens = F.substring_index(
        _strip_trailing_separators(as_column(text), separator), separator, -n
    )
    return F.substring_index(last_tokens, separator, 1)


def _strip_trailing_separators(text: Column, separator: str) -> Column:
    """Strip trailing separators, returning NULL if ``text`` consists only of separators."""
    if len(separator) != 1:
        raise ValueError(f"The separator must be one character, but is {separator!r}.")
    stripped = F.rtrim(text, F.lit(separator))
    return F.when((stripped != "") | (text == ""), stripped)


def line_count(text: ColumnOrName) -> Column:
    """Count lines terminated by LF, CRLF or CR, plus any unterminated final line."""
    text = as_column(text)
    is_unterminated = ~((text == "") | text.endswith("\n") | text.endswith("\r"))
    return F.regexp_count(text, F.lit(r"\r\n?|\n")) + is_unterminated.cast("int")


def regex_matches(text: ColumnOrName, pattern: str) -> Column:
    """Return all non-overlapping matches (group 0) of a Java regex, from left to right."""
    return F.regexp_extract_all(as_column(text), F.lit(pattern), 0)


def nth_regex_match(text: ColumnOrName, pattern: str, index: int) -> Column:
    """Return the match at zero-based ``index``; ``""`` if there is none, NULL for NULL input."""
    text = as_column(text)
    match = F.get(regex_matches(text, pattern), index)
    return F.when(text.isNotNull(), F.coalesce(match, F.lit("")))


def matches_whole(text: Column, pattern: str) -> Column:
    """Check for a full-string match. Unlike with ``$``, a trailing newline is not ignored."""
    return text.rlike(rf"\A(?:{pattern})\z")


def hash_key(*columns: ColumnOrName, separator: str = "") -> Column:
    """Build a surrogate key as the hex SHA-256 of the concatenated columns; NULL if any is NULL.

    Without a separator, (1, "23") and (12, "3") produce the same key.
    """
    return F.sha2(key_text(*columns, separator=separator), 256)


def key_text(*columns: ColumnOrName, separator: str = "") -> Column:
    """Build the string that :func:`hash_key` hashes. It has the same uniqueness as the hash."""
    first, *others = [as_column(column).cast("string") for column in columns]
    parts = [first]
    for other in others:
        parts += [F.lit(separator), other] if separator else [other]
    return F.concat(*parts)
