import hashlib
import re
from decimal import Decimal

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from reshapekit.functions.arrays import flatten_distinct
from reshapekit.functions.columns import as_column, make_unique_names
from reshapekit.functions.headers import declared_names, folded_name, header_names
from reshapekit.functions.money import USD_PATTERN, usd_decimal, usd_double
from reshapekit.functions.paths import filled_segments, path_segments, segment_id
from reshapekit.functions.text import (
    hash_key,
    line_count,
    nth_regex_match,
    split_tokens,
    token_from_end,
)
from reshapekit.sources.small_tables import create_inline_table
from tests.helpers import assert_column_mapping, assert_rows_equal


def tokenize_reference(text: str, separator: str) -> list[str]:
    tokens = text.split(separator)
    while text and tokens and not tokens[-1]:
        tokens.pop()
    return tokens


@given(st.lists(st.text("ab :|.\\\n\ré𝔷", max_size=7), min_size=60, unique=True))
@pytest.mark.parametrize("separator", [":", "|", ".", "\\", " "])
def test_tokenization_matches_reference_implementation(spark, separator, texts):
    df = create_inline_table(spark, [(text,) for text in texts], "text string")
    result_df = df.select(
        "text", split_tokens("text", separator), token_from_end("text", separator, 2)
    )
    expected = {text: tokenize_reference(text, separator) for text in texts}
    assert_rows_equal(
        result_df, [(t, s, s[-2:][0] if s else None) for t, s in expected.items()]
    )


def test_second_last_token(spark):
    cases = {
        "a:b:c": "b",
        "a:b:": "a",
        "a::c": "",
        "a": "a",
        "": "",
        ":::": None,
        None: None,
    }
    assert_column_mapping(spark, lambda text: token_from_end(text, ":", 2), cases)


def test_token_from_end_validates_arguments(spark):
    with pytest.raises(ValueError, match="one character"):
        token_from_end("text", "::")
    with pytest.raises(ValueError, match="counts from 1"):
        token_from_end("text", ":", 0)


@given(st.lists(st.text("a \n\r\x0b ", max_size=6), min_size=60, unique=True))
def test_line_count_matches_bytes_splitlines(spark, texts):
    assert_column_mapping(
        spark, line_count, {text: len(text.encode().splitlines()) for text in texts}
    )


@pytest.mark.parametrize("index", [-1, 0, 2, 3, 99])
def test_nth_regex_match(spark, index):
    texts = [
        "USD 18,250.00 USD 4,120.7 USD 0,9.00 USD300,120.0",
        "USD 5.00 USD 1234 usd 99.10 USD 12/50 USD 1,234,567.89",
        "USD 12\n50 USD ١٢.٥٠",
        "",
    ]
    cases = {None: None}
    for text in texts:
        matches = [match[0] for match in re.finditer(USD_PATTERN, text, re.ASCII)]
        cases[text] = matches[index] if 0 <= index < len(matches) else ""
    assert_column_mapping(
        spark, lambda text: nth_regex_match(text, USD_PATTERN, index), cases
    )


def test_parses_usd_amounts(spark):
    max_decimal = "9" * 20 + "." + "9" * 18
    decimal_cases = {
        "USD 1,234,567": Decimal("1234567"),
        "USD 4,120.75": Decimal("4120.75"),
        f"USD {max_decimal}": Decimal(max_decimal),
        f"USD 1{max_decimal}": None,
        f"USD {max_decimal}1": None,
        "USD 12/50": None,
        "USD 12e5": None,
        "USD 12 50": None,
    }
    assert_column_mapping(spark, usd_decimal, decimal_cases)
    assert_column_mapping(
        spark,
        usd_double,
        {"USD 1" + "0" * 30: 1e30, "USD 1,0.5": 10.5, "USD 12e5": None},
    )


def test_hash_key(spark):
    def sha256_hex(text):
        return hashlib.sha256(text.encode()).hexdigest()

    rows = [(1, "23"), (12, "3"), (7, "é "), (7, ""), (None, "x"), (7, None)]
    df = create_inline_table(spark, rows, "id int, day string")
    assert_rows_equal(
        df.select(hash_key("id", "day"), hash_key("id", "day", separator="|")),
        [
            (sha256_hex("123"), sha256_hex("1|23")),
            (sha256_hex("123"), sha256_hex("12|3")),
            (sha256_hex("7é "), sha256_hex("7|é ")),
            (sha256_hex("7"), sha256_hex("7|")),
            (None, None),
            (None, None),
        ],
    )


def test_flatten_distinct_keeps_first_occurrences(spark):
    rows = [([["b", None, "a"], None, [], ["a", None, "c"]],), ([],), (None,)]
    df = create_inline_table(spark, rows, "lists array<array<string>>")
    assert_rows_equal(
        df.select(flatten_distinct("lists")), [(["b", None, "a", "c"],), ([],), (None,)]
    )


def test_path_segments(spark):
    cases = {
        "/5//7/": ["", "5", "", "7"],
        "5/": ["5"],
        "//": [],
        "42": [None],
        "": [None],
    }
    assert_column_mapping(spark, path_segments, {**cases, None: [None]})
    assert_column_mapping(
        spark, filled_segments, {"/5//x/": ["5", "x"], "/": [], "42": [], None: []}
    )


def test_segment_id_accepts_only_ascii_digits(spark):
    invalid_segments = ["-1", "+1", " 1", "1\n", "1.0", "١", "9223372036854775808", ""]
    assert_column_mapping(
        spark, segment_id, {"007": 7, **dict.fromkeys(invalid_segments)}
    )


def test_column_names_in_ddl_and_headers(spark):
    ddl_cases = {
        "b int,  cost decimal(18, 14),a string, b int": ["a", "b", "cost"],
        "net(usd) decimal(9,2),": ["net(usd)"],
    }
    assert_column_mapping(spark, declared_names, ddl_cases)
    assert_column_mapping(
        spark, header_names, {"a,, b,a": ["a", " b", "a"], "": [], None: []}
    )
    assert_column_mapping(
        spark, folded_name, {"A.b_1 ": "ab1", "größe": "gre", "K": ""}
    )


def test_as_column_resolves_names_with_dots_and_backticks(spark):
    df = spark.range(1).select(F.lit(1).alias("a.b"), F.lit(2).alias("c`d"))
    assert_rows_equal(df.select(as_column("a.b"), as_column("c`d")), [(1, 2)])


def test_make_unique_names():
    assert make_unique_names(["lot", "Lot", "lot_2", "LOT"]) == [
        "lot",
        "Lot_2",
        "lot_2_2",
        "LOT_3",
    ]
