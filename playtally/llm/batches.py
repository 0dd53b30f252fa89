"""Apply Python transforms to Arrow batches bounded by byte size rather than row count."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import chain, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import DataType, StructField, StructType

from playtally.functions.names import quoted_col

_SLICE_BYTES = 2 << 20


class BatchTransform(NamedTuple):
    """A transform that computes column ``name``, of type ``kind``, from column ``source``.

    ``start`` is called once per task and returns the function to apply to each batch.
    """

    source: str
    name: str
    kind: DataType
    start: Callable[[], Callable[[pa.Array], pa.Array]]


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices that limit ``column`` to a few megabytes plus at most one value."""
    # Prefetch one batch: a worker can stall if it writes while its socket is full of input.
    for batch, _ in pairwise(chain(batches, [None])):
        values = batch.column(column)
        length_fn = (
            pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
        )
        cumulative_sizes = np.cumsum(
            length_fn(values).fill_null(0).to_numpy(), dtype=np.int64
        )
        offsets = np.flatnonzero(np.diff(cumulative_sizes // _SLICE_BYTES, prepend=-1))
        for offset, length in zip(offsets, np.diff(offsets, append=len(batch))):
            yield batch.slice(offset, length)
            pa.default_memory_pool().release_unused()


def iter_strings(values: pa.Array) -> Iterator[str]:
    """Yield each value as a string. Nulls become empty strings and invalid UTF-8 becomes U+FFFD."""
    for value in values.cast(pa.large_binary()).to_pylist():
        yield value.decode(errors="replace") if value else ""


def apply_batch_transforms(
    df: DataFrame,
    transforms: Sequence[BatchTransform],
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Apply ``transforms`` in one Python worker, passing through ``keep`` columns (default: all).

    A transform may read the output of an earlier one. Outputs replace columns of the same name.
    """
    output_cols = [transform.name for transform in transforms]
    replaced_cols = {name.lower() for name in output_cols}
    passthrough_cols = [
        c
        for c in (df.columns if keep is None else keep)
        if c.lower() not in replaced_cols
    ]
    source_cols = [
        t.source for i, t in enumerate(transforms) if t.source not in output_cols[:i]
    ]
    input_cols = list(dict.fromkeys(source_cols + passthrough_cols))

    def transform_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        batch_fns = [transform.start() for transform in transforms]
        for batch in slice_batches(
            (batch.rename_columns(input_cols) for batch in batches), input_cols[0]
        ):
            columns = dict(zip(input_cols, batch.columns))
            for transform, batch_fn in zip(transforms, batch_fns):
                columns[transform.name] = batch_fn(columns[transform.source])
            yield pa.record_batch(
                {name: columns[name] for name in passthrough_cols + output_cols}
            )

    fields = [df.schema[name] for name in passthrough_cols] + [
        StructField(t.name, t.kind) for t in transforms
    ]
    # Alias columns by position because mapInArrow cannot handle dots in column names.
    aliased_df = df.select(
        *(quoted_col(name).alias(f"_{i}") for i, name in enumerate(input_cols))
    )
    return aliased_df.mapInArrow(transform_batches, StructType(fields))
