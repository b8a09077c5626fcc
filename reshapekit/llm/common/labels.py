"""Select labelled documents for model training."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def in_fold(fold: int, n_folds: int) -> Column:
    """Check whether the CRC-32 of ``doc_id`` as a string maps to ``fold``. False for a NULL id."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Return ``doc_id``, ``text`` and ``label`` for up to ``max_examples`` documents, one per id.

    ``labels`` has ``doc_id`` and ``label`` columns. Labels other than 0 and 1 are ignored, as are
    ids with conflicting labels. Sampling by id hash makes the result deterministic. Only the
    sampled ids are broadcast, and only their texts are shuffled.
    """
    sample = (
        labels.filter(F.col("label").cast("int").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.avg(F.col("label").cast("int")).alias("label"))
        .filter(F.col("label").isin(0, 1))
        .join(docs.select("doc_id").distinct(), "doc_id")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    return (
        docs.select("doc_id", "text")
        .join(F.broadcast(sample), "doc_id")
        .groupBy("doc_id")
        .agg(F.max("text").alias("text"), F.max("label").cast("int").alias("label"))
    )
