"""Date parsing expressions."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from reshapekit.functions.text import matches_whole

# Regex for each date format token. Unlisted tokens fall back to a wildcard.
_DATE_TOKEN_PATTERNS = {
    "yyyy": r"(?!0000)\d{4}",
    "MM": r"\d\d",
    "M": r"\d\d?",
    "dd": r"\d\d",
    "d": r"\d\d?",
}


def parse_date(text: Column, *formats: str) -> Column:
    """Parse a date using the first format that fits the entire string; return NULL if none does."""
    # A failed parse throws inside Spark, which is far more expensive than a regex pre-check.
    dates = [
        F.when(matches_whole(text, _date_format_to_regex(f)), F.try_to_date(text, f))
        for f in formats
    ]
    return F.coalesce(*dates)


def _date_format_to_regex(date_format: str) -> str:
    """Build a regex that matches every date in the given format."""
    parts = re.findall(r"y+|M+|d+|[^yMd]+", date_format)
    return "".join(
        re.escape(p) if p in (".", "-", "/") else _DATE_TOKEN_PATTERNS.get(p, ".*?")
        for p in parts
    )
