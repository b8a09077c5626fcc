"""Preserve the exact source text of JSON values.

Spark's parsers normalize their input: ``1.50`` becomes ``1.5``, ``2e3`` becomes ``2000.0`` and
objects and arrays lose their whitespace. Numbers are preserved by quoting them before parsing.
Containers are extracted from the source text, which is slow, so callers only do so when they
encounter one.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_WHITE_SPACE = " \t\r\n"
_STRING = r'"(?:[^"\\]++|\\.)*+"'
_NUMBER = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?"

# Numbers that parsing leaves unchanged: integers of up to 38 digits, except for -0.
_SAFE_INTEGER = r"(?:0|-?[1-9]\d{0,37}+)(?![\d.eE])"

# Each match resumes where the last ended and skips string literals, so digits in them are ignored.
_NEXT_UNSAFE_NUMBER = (
    rf'\G((?:[^"\d-]++|{_STRING}|{_SAFE_INTEGER})*+)({_NUMBER})(?=\s*+[,\]}}])'
)

# A fragment is a bracket, a comma, or the text between two of those. Inner containers with no
# further nesting are treated as plain text to keep the fragment count low.
_FLAT_CONTAINER = r'[\[{](?:[^"\[\]{}]++|' + _STRING + r")*+[\]}]"
_FRAGMENT = r'\A.|(?:[^"\[\]{},]++|' + _STRING + "|" + _FLAT_CONTAINER + ")++|."

# The bracket or comma before a value, and its key if it has one.
_BEFORE_VALUE = rf"\A.(?:\s*+{_STRING}\s*+:)?"


def quote_numbers(text: Column) -> Column:
    """Quote numbers that the parser would otherwise reformat. Invalid JSON stays invalid."""
    return F.regexp_replace(text, _NEXT_UNSAFE_NUMBER, '$1"$2"')


def child_sources(container: Column) -> Column:
    """Return the source text of each child value of a valid JSON object or array, in order."""

    def decode_child(hex_text: Column) -> Column:
        value = F.regexp_replace(F.unhex(hex_text).cast("string"), _BEFORE_VALUE, "")
        return F.btrim(value, F.lit(_WHITE_SPACE))

    # Nested arrays are parsed as strings, so only the nulls between top-level children become "|".
    delimited = F.array_join(
        F.from_json(_encode_source_tree(container), "array<string>"), "", "|"
    )
    hex_children = F.split(F.regexp_replace(delimited, "[^0-9A-F|]++", ""), r"\|")
    return F.array_remove(F.transform(hex_children, decode_child), "")


def member_sources(obj: Column) -> Column:
    """Map each unescaped key of a valid JSON object to the source text of its value."""
    return F.map_from_arrays(F.json_object_keys(obj), child_sources(obj))


def _encode_source_tree(container: Column) -> Column:
    """Build JSON with the container's structure, hex-encoding its source to prevent reformatting.

    Every container becomes an array, with a null after each of its children.
    """

    def encode_fragment(fragment: Column) -> Column:
        hex_text = F.hex(fragment)
        return (
            F.when(fragment.isin("[", "{"), F.concat(F.lit('",["'), hex_text))
            .when(fragment == ",", F.concat(F.lit('",null,"'), hex_text))
            .when(
                fragment.isin("]", "}"),
                F.concat(F.lit('",null,"'), hex_text, F.lit('"],"')),
            )
            .otherwise(hex_text)
        )

    fragments = F.regexp_extract_all(
        F.btrim(container, F.lit(_WHITE_SPACE)), F.lit(_FRAGMENT), 0
    )
    return F.btrim(
        F.array_join(F.transform(fragments, encode_fragment), ""), F.lit('",')
    )
