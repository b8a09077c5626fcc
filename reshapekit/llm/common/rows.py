"""Filter and replicate rows of any schema using a narrow table of per-key copy counts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reshapekit.operators.ranges import DEFAULT_CHUNK_SIZE


def text_or_empty() -> Column:
    """Return the ``text`` column with NULL replaced by an empty string."""
    return F.coalesce("text", F.lit(""))


def text_digest() -> Column:
    """Return the 32-byte SHA-256 digest of :func:`text_or_empty` encoded as UTF-8."""
    return F.unhex(F.sha2(text_or_empty(), 256))


def doc_id_as_long() -> Column:
    """Cast the ``doc_id`` column to a 64-bit integer."""
    return F.col("doc_id").cast("bigint").alias("doc_id")


def numbered_copies(df: DataFrame, count: str, number: str) -> DataFrame:
    """Replicate each row ``count`` times, adding a 1-based index in the ``number`` column.

    Counts must be at least 1. Copies are exploded in chunks, so even billions of copies never
    require a single array of that length.
    """
    chunks = df.withColumn(
        number, F.explode(F.sequence(F.lit(1), count, F.lit(DEFAULT_CHUNK_SIZE)))
    )
    chunk_end = F.least(F.col(number) + (DEFAULT_CHUNK_SIZE - 1), F.col(count))
    return chunks.withColumn(number, F.explode(F.sequence(number, chunk_end)))


def repeat_rows(
    df: DataFrame, key: Column, copy_counts: DataFrame, default: int = 0
) -> DataFrame:
    """Deduplicate ``df`` by ``key``, then replicate each row according to ``copy_counts``.

    ``copy_counts`` has ``key`` and ``copies`` columns, with at most one row per key. Unmatched keys
    get ``default`` copies. Use a struct key for null-safe matching. Ties between rows with the
    same key are broken deterministically by row hash. The rows are shuffled once.
    """
    row = F.col("row")
    return (
        df.select(key.alias("key"), F.struct("*").alias("row"))
        .join(copy_counts.select("key", "copies"), "key", "left")
        .withColumn("copies", F.coalesce("copies", F.lit(default)))
        .filter(F.col("copies") > 0)
        .groupBy("key")
        .agg(
            F.min_by(row, F.xxhash64(row.cast("string"))).alias("row"),
            F.max("copies").alias("n"),
        )
        .transform(numbered_copies, "n", "copy")
        .select("row.*")
    )
