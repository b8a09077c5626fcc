"""Extract USD amounts from free-text price fields."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from reshapekit.functions.columns import ColumnOrName, as_column
from reshapekit.functions.text import matches_whole, regex_matches

# Matches a USD amount. The unescaped dot matches any character and must follow at least two
# digits, so "USD 1234" and "USD 12/50" match while "USD 5.00" does not.
USD_PATTERN = r"USD (\d+),?(\d+).\d+"


def usd_matches(price: ColumnOrName) -> Column:
    """Extract every USD amount in ``price`` as a string, from left to right."""
    return regex_matches(price, USD_PATTERN)


def usd_decimal(match: ColumnOrName) -> Column:
    """Parse a match as an exact ``decimal(38,18)``; NULL if it is non-numeric or does not fit."""
    number = _number_text(match)
    return F.when(
        matches_whole(number, r"\d{1,20}(?:\.\d{0,18})?"), number.cast("decimal(38,18)")
    )


def usd_double(match: ColumnOrName) -> Column:
    """Parse a match of any length as the nearest double; NULL if it is non-numeric."""
    number = _number_text(match)
    return F.when(matches_whole(number, r"\d+(?:\.\d+)?"), number.cast("double"))


def _number_text(match: ColumnOrName) -> Column:
    return F.replace(F.replace(as_column(match), F.lit("USD ")), F.lit(","))
