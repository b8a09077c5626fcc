import math
import random
from decimal import ROUND_HALF_UP, Context, Decimal, localcontext

import pytest
from pyspark.sql import functions as F

from reshapekit.functions.decimals import cast_decimal, exact_sum
from reshapekit.sources.small_tables import create_inline_table
from tests.helpers import assert_column_mapping, assert_rows_equal, session_settings

HIGH_PRECISION_CONTEXT = Context(prec=100, rounding=ROUND_HALF_UP)


def test_cast_decimal_uses_shortest_double_representation(spark):
    rng = random.Random(1)
    values = [
        7.35,
        12.45,
        1.3444,
        6e-19,
        5e-19,
        -5e-19,
        1e-19,
        -0.0,
        9.999999999999998e19,
    ]
    values += [sign * 2.0**power for power in range(-70, 67) for sign in (1, -1)]
    values += [rng.uniform(-1, 1) * 10 ** rng.uniform(-19, 20) for _ in range(20_000)]
    values += [
        float(f"{rng.randrange(10**9)}e{rng.randint(5, 11)}") for _ in range(5_000)
    ]
    expected = {
        v: Decimal(repr(v)).quantize(Decimal("1e-18"), context=HIGH_PRECISION_CONTEXT)
        for v in values
    }
    assert_column_mapping(spark, cast_decimal, expected, given="double")


def test_cast_decimal_returns_null_for_unrepresentable_values(spark):
    values = [1e20, -1e20, 1e300, math.inf, -math.inf, math.nan, None]
    df = create_inline_table(spark, [(value,) for value in values], "value double")
    assert_rows_equal(df.select(cast_decimal("value")), [(None,)] * len(values))


def test_cast_decimal_with_custom_precision_and_scale(spark):
    cases = {2.675: Decimal("2.68"), -2.675: Decimal("-2.68"), 1000.0: None, 1e17: None}
    assert_column_mapping(
        spark, lambda value: cast_decimal(value, 5, 2), cases, given="double"
    )


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("scale", [0, 2, 18])
def test_exact_sum_handles_intermediate_overflow(spark, scale, ansi):
    rng = random.Random(scale)
    limit = 10**38
    groups = [
        [limit - 1, limit - 1, 1 - limit],
        [1 - limit, 1 - limit, limit - 1],
        [limit // 2, limit // 2, -1],
        [limit // 2, limit // 2],
        [limit - 1, 1],
        [limit - 1, 1 - limit, 1],
        [10**24, -1],
        [limit - 1] * 50,
    ]
    for _ in range(300):
        bounds = [
            10 ** rng.choice([2, 20, 24, 25, 38, 38]) for _ in range(rng.randint(1, 6))
        ]
        groups.append([rng.randrange(1 - bound, bound) for bound in bounds])
    with localcontext(HIGH_PRECISION_CONTEXT):
        rows = [
            (k, Decimal(n).scaleb(-scale))
            for k, group in enumerate(groups)
            for n in group
        ]
        totals = [
            Decimal(sum(g)).scaleb(-scale) if abs(sum(g)) < limit else None
            for g in groups
        ]
    df = create_inline_table(
        spark, [*rows, (-1, None)], f"key int, value decimal(38,{scale})"
    )
    with session_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        result_df = df.groupBy("key").agg(
            exact_sum(F.col("value"), scale).alias("total")
        )
        assert result_df.dtypes[1] == ("total", f"decimal(38,{scale})")
        assert_rows_equal(result_df, [*enumerate(totals), (-1, 0)])
