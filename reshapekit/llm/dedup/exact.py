"""Incremental exact deduplication of batches against a persistent index of text digests."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reshapekit import storage
from reshapekit.llm.common.rows import (
    doc_id_as_long,
    numbered_copies,
    repeat_rows,
    text_digest,
)


class DigestIndex:
    """An index from the SHA-256 digest of each ingested text to the id of the retained document.

    The index is a Parquet table in ``folder``, bucketed and sorted by digest. Each batch is
    reduced to its distinct digests, a sort-merge anti-join finds the new ones, and these are
    appended. Only the batch's digests are shuffled, never the index or the texts.

    ``buckets`` is fixed at creation and defaults to the session's number of shuffle partitions.
    See :meth:`absorb` to rebucket an index that has grown too large. Concurrent writers are not
    supported.
    """

    def __init__(self, spark: SparkSession, folder: str, buckets: int | None = None):
        self._spark = spark
        self._location = storage.qualify_path(spark, f"{folder}/digests")
        buckets_path = f"{folder}/buckets.txt"
        if not storage.exists(spark, buckets_path):
            n_buckets = buckets or spark.conf.get("spark.sql.shuffle.partitions")
            storage.make_folder(spark, self._location)
            storage.write_small_file(spark, buckets_path, str(n_buckets))
        self._buckets = int(storage.read_small_file(spark, buckets_path))
        if buckets not in (None, self._buckets):
            raise ValueError(
                f"The index at {folder} has {self._buckets} buckets, not {buckets}."
            )

    def add(self, docs: DataFrame) -> DataFrame:
        """Add a batch to the index and return the deduplication result for each row.

        Texts must match exactly, with NULL treated as an empty string. A previously indexed text
        keeps its original document. Otherwise the largest ``doc_id`` is kept, with NULL ids ranked
        last. Among rows with the same id and text, at most one is kept. The operation is
        idempotent: retrying a batch, for example after a crash, returns the same results.

        Returns ``doc_id``, ``keep_id``, ``group_size`` (the number of batch rows with this text),
        ``kept`` and ``digest``.
        """
        digests = docs.select(doc_id_as_long(), text_digest().alias("digest"))
        doc_counts = storage.materialize(
            digests.groupBy("digest", "doc_id").count(), "digests"
        )
        with storage.Scratch(self._spark, "delivery") as scratch:
            digest_groups = scratch.store(
                doc_counts.groupBy("digest").agg(
                    F.max("doc_id").alias("keep_id"), F.sum("count").alias("group_size")
                )
            )
            self._append_unseen(digest_groups.select("digest", "keep_id"))
            resolved = digest_groups.drop("keep_id").join(
                self.read().hint("merge"), "digest"
            )
            # Materialize both sides of the final join so Spark can split skewed digests.
            resolved = storage.materialize(resolved, "texts")

        is_kept = F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("repeat") == 1)
        return (
            doc_counts.join(resolved, "digest")
            .transform(numbered_copies, "count", "repeat")
            .select("doc_id", "keep_id", "group_size", is_kept.alias("kept"), "digest")
        )

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """Add a batch to the index and return the rows :meth:`add` keeps, with all columns."""
        retained = self.add(docs).filter("kept")
        copy_counts = retained.select(
            F.struct("doc_id", "digest").alias("key"), F.lit(1).alias("copies")
        )
        return repeat_rows(
            docs, F.struct(doc_id_as_long(), text_digest().alias("digest")), copy_counts
        )

    def absorb(self, other: "DigestIndex") -> None:
        """Merge ``other`` into this index, leaving it unchanged. Existing digests keep their ids.

        Each batch adds a file to every bucket. Merging into an empty index compacts these to one
        sorted file per bucket and allows a higher bucket count. Safe to retry after a crash.
        """
        self._append_unseen(other.read())

    def unseen(self, digests: DataFrame) -> DataFrame:
        """Return the rows whose ``digest`` is not in the index."""
        return digests.join(self.read().hint("merge"), "digest", "left_anti")

    def read(self) -> DataFrame:
        """Return a snapshot of the index, with columns ``digest`` and ``keep_id``."""
        with self._table() as table:
            return self._spark.table(table)

    def _append_unseen(self, entries: DataFrame) -> None:
        with self._table() as table:
            self.unseen(entries).repartition(self._buckets, "digest").write.insertInto(
                table
            )

    @contextmanager
    def _table(self) -> Iterator[str]:
        """Temporarily register the index in the catalog, Spark's only source of bucket metadata.

        The table is external, so dropping it does not delete the files.
        """
        name = f"digest_index_{uuid.uuid4().hex}"
        location = self._location.replace("\\", "\\\\").replace("'", "\\'")
        self._spark.sql(
            f"CREATE TABLE {name} (digest binary, keep_id bigint) USING parquet "
            f"CLUSTERED BY (digest) SORTED BY (digest) INTO {self._buckets} BUCKETS "
            f"LOCATION '{location}'"
        )
        try:
            yield name
        finally:
            self._spark.sql(f"DROP TABLE {name}")
