"""Extract and aggregate USD amounts from free-text price fields."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reshapekit.functions.columns import as_column, as_columns
from reshapekit.functions.decimals import exact_sum
from reshapekit.functions.money import usd_decimal, usd_matches


def explode_amounts(df: DataFrame, price_col: str) -> DataFrame:
    """Replace ``price_col`` with one row per match: ``match_index``, ``match_text``, ``amount``."""
    matches = F.posexplode(usd_matches(price_col)).alias("match_index", "match_text")
    exploded_df = df.select("*", matches).drop(as_column(price_col))
    return exploded_df.withColumn("amount", usd_decimal("match_text"))


def aggregate_amounts(df: DataFrame, price_col: str, keys: Sequence[str]) -> DataFrame:
    """Compute each group's ``n_lines``, ``n_amounts``, exact ``total`` and ``largest`` amount."""
    matches = F.posexplode_outer(usd_matches(price_col)).alias("_index", "_match")
    amounts_df = df.select(*as_columns(keys), matches).withColumn(
        "_amount", usd_decimal("_match")
    )
    return amounts_df.groupBy(*as_columns(keys)).agg(
        F.count_if(F.coalesce("_index", F.lit(0)) == 0).alias("n_lines"),
        F.count("_amount").alias("n_amounts"),
        exact_sum("_amount").alias("total"),
        F.max("_amount").alias("largest"),
    )
