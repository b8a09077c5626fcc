"""Process Arrow batches in slices, so memory usage scales with the slice size."""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from reshapekit.llm.common import arrays

SLICE_SIZE = 2**20


def sliced_udf(
    func: Callable[..., pa.Array], return_type: str, size: int = SLICE_SIZE
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies ``func`` to slices of its string or list columns."""

    def apply_in_slices(*columns: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(*batch_slice) for batch_slice in iter_slices(columns, size)]
        )

    return F.arrow_udf(apply_in_slices, return_type)


def iter_slices(
    columns: tuple[pa.Array, ...], size: int = SLICE_SIZE
) -> Iterator[list[pa.Array]]:
    """Yield row-aligned slices with about ``size`` bytes or elements of the first column."""
    first = columns[0]
    lengths = (
        first.value_lengths()
        if pa.types.is_list(first.type)
        else pc.binary_length(first)
    )
    starts = arrays.lengths_to_offsets(lengths.fill_null(0).to_numpy() + 1)[:-1]
    split_points = np.flatnonzero(np.diff(starts // size)) + 1
    for start, end in pairwise([0, *split_points.tolist(), len(first)]):
        yield [column[start:end] for column in columns]
