"""Distinguish malformed JSON from valid JSON that exceeds Spark's parser limits.

The parser rejects numbers over 1,000 characters, nesting of about 1,000 levels, keys over 50,000
characters and strings over 20 million, and reports them the same way as malformed input.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_LONGEST_NUMBER = 1000
_SAFE_DEPTH = 990
_SAFE_LENGTH = 50_000

_STRING = r'"(?:[^"\\\x00-\x1F]++|\\["\\/bfnrt]|\\u\p{XDigit}{4})*+"'
_NUMBER = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+"
_TOKEN = rf"{_STRING}|{_NUMBER}|true|false|null|[^ \t\r\n]"
# Each match resumes where the last ended and skips string literals, so digits in them are ignored.
_NEXT_LONG_NUMBER = (
    rf'\G((?:[^"\d-]++|{_STRING}|[-+.eE\d]{{1,{_LONGEST_NUMBER}}}+(?![-+.eE\d]))*+)'
    rf"{_NUMBER}(?![-+.eE\d])"
)

# JSON grammar as a pushdown automaton. Each key is the top stack symbol plus the next token, and
# its value replaces that symbol. V is a value, s a string and 0 any other scalar. A and O are the
# body of an array and of an object, and a and o are the remainder after an entry.
_STATE_TRANSITIONS = {
    **{"Vs": "", "V0": "", "V[": "A", "V{": "O"},
    **{"A]": "", "As": "a", "A0": "a", "A[": "Aa", "A{": "Oa", "a,": "Va", "a]": ""},
    **{"O}": "", "Os": ":Vo", "o,": "s:Vo", "o}": "", "ss": "", "::": ""},
}


def replace_oversized_numbers(text: Column) -> Column:
    """Replace numbers that are too long to parse with a placeholder so the rest can be read."""
    shortened = F.regexp_replace(text, _NEXT_LONG_NUMBER, "$1 1e999")
    return F.when(F.octet_length(text) > _LONGEST_NUMBER, shortened).otherwise(text)


def fail_if_beyond_limits(rejected_text: Column) -> Column:
    """Raise an error if rejected text is valid JSON beyond the parser limits; else return NULL."""
    bracket_count = F.octet_length(rejected_text) - F.octet_length(
        F.translate(rejected_text, "[{", "")
    )
    is_large = (F.octet_length(rejected_text) > _SAFE_LENGTH) | (
        bracket_count > _SAFE_DEPTH
    )
    message = F.format_string(
        "This JSON of %d bytes nests too deeply for Spark, or has too long a key or string: %s",
        F.octet_length(rejected_text),
        F.left(rejected_text, F.lit(200)),
    )
    return F.when(
        is_large, F.when(_is_valid_json(rejected_text), F.raise_error(message))
    )


def _is_valid_json(text: Column) -> Column:
    """Check whether text is exactly one JSON value. Slow, but has no size or depth limits."""
    tokens = F.regexp_extract_all(text, F.lit(_TOKEN), 0)
    transitions = F.map_from_arrays(
        F.lit(list(_STATE_TRANSITIONS)), F.lit(list(_STATE_TRANSITIONS.values()))
    )

    def consume_token(stack: Column, token: Column) -> Column:
        token_type = (
            F.when(token.rlike(r'(?s)\A".'), "s")
            .when(token.rlike(r"\A(?:\d|..)"), "0")
            .when(token != "s", token)
        )
        replacement = transitions[F.concat(stack.substr(1, 1), token_type)]
        return F.concat(replacement, F.substr(stack, F.lit(2)))

    return F.aggregate(tokens, F.lit("V"), consume_token) == ""
