"""Corpus-wide aggregations and lookups without exploding to one Spark row per word.

Rows are hash-partitioned into *blocks* of a few megabytes. Each block pre-aggregates its words,
shingles or passages and emits one request per distinct key. Requests are shuffled to *shards* by
key, so a shard sees every request for its keys, and responses are shuffled back. Even a hot key
that makes up a third of the corpus costs one request per block. Nothing is broadcast or collected.

All requests from one block to one shard are packed into a single row of arrays. With more shards
than keys per block, this degrades to the usual one row per key.
"""

import copy
import math
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.typing import DTypeLike
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reshapekit.llm.common import arrays
from reshapekit.llm.common.rows import numbered_copies
from reshapekit.storage import Scratch, materialize

BLOCK_BYTES = 4 * 2**20
# Minimum block count, so that small tables are still processed in parallel.
_MIN_BLOCKS = 64
# Estimated size of a row, excluding its text.
_ROW_OVERHEAD_BYTES = 32
# Limit each bundle of duplicate rows to a fraction of a block to keep blocks balanced.
_BUNDLES_PER_BLOCK = 16
# Each bucket of stored blocks is read by one task, so scale the bucket count, not the bucket size.
_BLOCKS_PER_BUCKET = 2

_RESPONSE_SCHEMA = "address int, sender int, answers binary"


class BlockResponses(NamedTuple):
    """Shard responses addressed to blocks, one per request and in request order."""

    rows: DataFrame
    dtype: np.dtype


class TextField(NamedTuple):
    """A text field of type ``dtype``, compressed to about half its normal shuffle size."""

    dtype: DTypeLike


Field = DTypeLike | TextField


def partition_into_blocks(
    df: DataFrame, size: Column, block_bytes: int = BLOCK_BYTES
) -> "Blocks":
    """Partition ``df`` into blocks of about ``block_bytes``, given each row's size in bytes.

    Duplicate texts with different ids are distributed like any other rows, but identical rows
    always hash to the same block. To avoid skew, duplicate groups larger than a block are counted
    before the shuffle and split into numbered bundles, which are expanded within each block.
    """
    row_bytes = _row_bytes(size)
    hashed = df.withColumn("row_hash", F.xxhash64(*df.columns))
    is_hot = (F.count("*") > 1) & (F.sum(row_bytes) > block_bytes)
    groups = hashed.groupBy("row_hash").agg(
        F.sum(row_bytes).alias("bytes"), is_hot.alias("crowd")
    )
    total_bytes, has_hot_keys = groups.agg(F.sum("bytes"), F.bool_or("crowd")).first()
    if has_hot_keys:
        hot_keys = materialize(groups.filter("crowd").select("row_hash"), "crowds")
        df = _bundle_duplicates(
            hashed, hot_keys, F.ceil(block_bytes / _BUNDLES_PER_BLOCK / row_bytes)
        )
    return Blocks(df, _block_count(total_bytes, block_bytes))


def partition_distinct_into_blocks(
    df: DataFrame, total_bytes: int | None, block_bytes: int = BLOCK_BYTES
) -> "Blocks":
    """Partition distinct rows into blocks without a scan, given their :func:`total_row_bytes`."""
    return Blocks(df, _block_count(total_bytes, block_bytes))


def total_row_bytes(size: Column) -> Column:
    """Sum row sizes in bytes, including per-row overhead. The result is NULL for empty input."""
    return F.sum(_row_bytes(size))


class Blocks:
    """A table split into ``count`` blocks by full-row hash. See :func:`partition_into_blocks`.

    All steps of a query reuse the same shuffle of the table. Row order within a block may differ
    between steps, so request order must not depend on it.
    """

    def __init__(self, df: DataFrame, count: int):
        self._count = count
        block_id = F.pmod(F.xxhash64(*df.columns), F.lit(count)).cast("int")
        self._rows = df.withColumn("block", block_id)

    def store(self, scratch: Scratch) -> "Blocks":
        """Materialize the blocks so that multiple queries can reuse the partitioning."""
        stored = copy.copy(self)
        stored._rows = self._store_by_block(self._rows, "block", scratch)
        return stored

    def store_replies(
        self, responses: BlockResponses, scratch: Scratch
    ) -> BlockResponses:
        """Materialize responses, bucketed so that stored blocks can read them without a shuffle."""
        return BlockResponses(
            self._store_by_block(responses.rows, "address", scratch), responses.dtype
        )

    def map(
        self, func: Callable[..., pa.Table], schema: str, *responses: BlockResponses
    ) -> DataFrame:
        """Apply ``func(block, *response_arrays)`` to each block and return the combined rows."""
        blocks = self._rows.groupBy("block")
        if not responses:
            return blocks.applyInArrow(
                lambda block: func(_expand_bundles(block)), schema
            )

        dtypes = [response.dtype for response in responses]
        responses_df = responses[0].rows.withColumn("step", F.lit(0))
        for step, response in enumerate(responses[1:], 1):
            responses_df = responses_df.union(
                response.rows.withColumn("step", F.lit(step))
            )

        def process_block(block, block_responses):
            block_responses = block_responses.sort_by("sender")
            response_arrays = [
                _unpack(
                    block_responses["answers"].filter(
                        pc.equal(block_responses["step"], step)
                    ),
                    dtype,
                )
                for step, dtype in enumerate(dtypes)
            ]
            return func(_expand_bundles(block), *response_arrays)

        return blocks.cogroup(responses_df.groupBy("address")).applyInArrow(
            process_block, schema
        )

    def ask(
        self,
        request_fn: Callable[..., tuple[np.ndarray, ...]],
        fields: list[Field],
        response_fn: Callable[..., np.ndarray],
        dtype: DTypeLike,
        *prior_responses: BlockResponses,
        shards_per_block: int = 1,
    ) -> BlockResponses:
        """Shuffle each block's requests to the shards and return the responses.

        ``request_fn(block, *prior_response_arrays)`` returns sorted 64-bit hash keys, then one
        array per entry in ``fields``. The first field must not be a :class:`TextField`.
        ``response_fn(*fields)`` receives a shard's requests, including every request for each of
        its keys, and returns one ``dtype`` value per request.
        """
        requests_df = self._send(
            request_fn, fields, self._count * shards_per_block, prior_responses
        )

        def respond(requests):
            return _build_responses(
                requests,
                fields[0],
                response_fn(*_unpack_requests(requests, fields)),
                dtype,
            )

        return BlockResponses(
            requests_df.groupBy("address").applyInArrow(respond, _RESPONSE_SCHEMA),
            np.dtype(dtype),
        )

    def count(self, key_fn: Callable[[pa.Table], np.ndarray]) -> BlockResponses:
        """Return global counts for each block's distinct keys, in ascending key order.

        Only 32 bits of each key are shuffled, so rare collisions overcount but never undercount.
        """

        def build_requests(block):
            keys, counts = np.unique(key_fn(block), return_counts=True)
            return keys, keys, counts

        def sum_counts(keys, counts):
            key_indices = np.unique(keys, return_inverse=True)[1]
            return np.minimum(np.bincount(key_indices, counts), 2**32 - 1)[key_indices]

        return self.ask(build_requests, [np.uint32, np.uint32], sum_counts, np.uint32)

    def look_up(
        self,
        key_fn: Callable[[pa.Table], np.ndarray],
        lookup_df: DataFrame,
        dtype: np.dtype,
    ) -> BlockResponses:
        """Look up each block's distinct keys in ``lookup_df``, in ascending key order.

        ``lookup_df`` needs a ``key`` column, the fields of ``dtype``, and every requested key.
        """
        fields, shards = [np.uint64], self._count

        def build_requests(block):
            keys = np.sort(key_fn(block))
            keys = keys[arrays.is_run_start(keys)]
            return keys, keys

        def respond(requests, lookup):
            (keys,) = _unpack_requests(requests, fields)
            indices = pc.index_in(
                keys.view(np.int64), lookup["key"].combine_chunks()
            ).to_numpy()
            matches = np.empty(len(keys), dtype)
            for name in dtype.names:
                matches[name] = lookup[name].to_numpy()[indices]
            return _build_responses(requests, fields[0], matches, dtype)

        shard = F.shiftright(F.shiftrightunsigned("key", 32) * shards, 32).cast("int")
        grouped_lookup = lookup_df.select(
            shard.alias("shard"), "key", *dtype.names
        ).groupBy("shard")
        grouped_requests = self._send(build_requests, fields, shards, ()).groupBy(
            "address"
        )
        return BlockResponses(
            grouped_requests.cogroup(grouped_lookup).applyInArrow(
                respond, _RESPONSE_SCHEMA
            ),
            dtype,
        )

    def _store_by_block(
        self, df: DataFrame, block_col: str, scratch: Scratch
    ) -> DataFrame:
        return scratch.store_bucketed(
            df, block_col, math.ceil(self._count / _BLOCKS_PER_BUCKET)
        )

    def _send(self, request_fn, fields, shards: int, prior_responses) -> DataFrame:
        names = [f"field{i}" for i in range(len(fields))]

        def pack_requests(block, *response_arrays):
            keys, *columns = request_fn(block, *response_arrays)
            shard = ((keys >> np.uint64(32)) * np.uint64(shards)) >> np.uint64(32)
            starts, lengths = arrays.find_runs(shard)
            senders = np.full(len(starts), block["block"][0].as_py(), np.int32)
            packed = [
                _pack(lengths, *field) for field in zip(columns, fields, strict=True)
            ]
            return pa.table(
                [shard[starts].astype(np.int32), senders, *packed],
                ["address", "sender", *names],
            )

        schema = ", ".join(
            ["address int", "sender int", *(f"{name} binary" for name in names)]
        )
        return self.map(pack_requests, schema, *prior_responses)


def _row_bytes(size: Column) -> Column:
    return F.coalesce(size, F.lit(0)).cast("long") + _ROW_OVERHEAD_BYTES


def _block_count(total_bytes: int | None, block_bytes: int) -> int:
    return max(_MIN_BLOCKS, math.ceil((total_bytes or 0) / block_bytes))


def _bundle_duplicates(
    hashed: DataFrame, hot_keys: DataFrame, capacity: Column
) -> DataFrame:
    """Collapse hot-key duplicates into rows with ``repeats`` up to ``capacity``; others get 1."""
    unskewed = hashed.join(hot_keys, "row_hash", "left_anti")
    remaining = F.col("n_equal") - (F.col("bundle") - 1) * capacity
    return (
        hashed.join(hot_keys, "row_hash", "left_semi")
        .groupBy(*hashed.columns)
        .agg(F.count("*").alias("n_equal"))
        .withColumn("n_bundles", F.ceil(F.col("n_equal") / capacity))
        .transform(numbered_copies, "n_bundles", "bundle")
        .withColumn("repeats", F.least(capacity, remaining))
        .drop("n_equal", "n_bundles")
        .unionByName(unskewed.withColumns({"bundle": F.lit(0), "repeats": F.lit(1)}))
        .drop("row_hash")
    )


def _expand_bundles(block: pa.Table) -> pa.Table:
    if "repeats" not in block.column_names:
        return block
    return block.take(arrays.owners(block["repeats"].to_numpy()))


def _unpack_requests(requests: pa.Table, fields: list[Field]) -> list[np.ndarray]:
    return [_unpack(requests[f"field{i}"], dtype) for i, dtype in enumerate(fields)]


def _build_responses(
    requests: pa.Table, first_field: DTypeLike, values: np.ndarray, dtype: DTypeLike
):
    lengths = (
        pc.binary_length(requests["field0"]).to_numpy()
        // np.dtype(first_field).itemsize
    )
    packed = _pack(lengths, values, dtype)
    return pa.table(
        {
            "address": requests["sender"],
            "sender": requests["address"],
            "answers": packed,
        }
    )


def _pack(lengths: np.ndarray, values: np.ndarray, field: Field) -> pa.Array:
    if isinstance(field, TextField):
        codec = pa.Codec("zstd")
        parts = _pack(lengths, values, field.dtype).to_pylist()
        return pa.array(
            [codec.compress(part, asbytes=True) for part in parts], pa.binary()
        )
    dtype = np.dtype(field)
    offsets = arrays.lengths_to_offsets(lengths) * dtype.itemsize
    return arrays.to_binary(offsets, values.astype(dtype.base, copy=False))


def _unpack(packed: pa.ChunkedArray, field: Field) -> np.ndarray:
    data = arrays.from_binary(packed)[1]
    if isinstance(field, TextField):
        with pa.CompressedInputStream(pa.BufferReader(data), "zstd") as stream:
            return np.frombuffer(stream.read(), field.dtype)
    return np.frombuffer(data, field)
