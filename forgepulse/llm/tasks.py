"""Helpers for running Arrow code over partitions of any size in slices of bounded size."""

import itertools
import weakref
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from forgepulse.llm.arrays import to_arrow, to_numpy, lengths_to_offsets, run_start_mask

# A task's intermediate arrays are tens of times larger than the input slice.
SLICE_BYTES = 2**20
# Maps each DataFrame returned by `map_slices` to its input DataFrame and map function.
_MAPPED = weakref.WeakKeyDictionary()

Batches = Iterator[pa.RecordBatch]


def map_slices(
    rows: DataFrame, func: Callable[[Batches], Iterable[Sequence]], schema: str
) -> DataFrame:
    """Apply `func` to each partition, passed as an iterator of slices of about `SLICE_BYTES`.

    `func` yields tuples of columns, as Arrow arrays, numpy arrays or lists. A row is never split.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Batches) -> Batches:
        for columns in func(_slice_batches(batches)):
            arrays = [
                _cast_to_arrow(*pair)
                for pair in zip(columns, arrow_schema.types, strict=True)
            ]
            yield pa.RecordBatch.from_arrays(arrays, schema=arrow_schema)

    return _map_in_arrow(rows, run, schema)


def map_each_slice(
    rows: DataFrame, func: Callable[[pa.RecordBatch], Sequence], schema: str
) -> DataFrame:
    """Apply `func` to each slice independently; a stateless variant of `map_slices`."""
    return map_slices(rows, lambda batches: map(func, batches), schema)


def with_derived_column(
    rows: DataFrame, target: str, func: Callable[[pa.Array], pa.Array], source: str
) -> DataFrame:
    """Compute column `target` by applying `func` to column `source`; both are "name type" DDL.

    Each Python step in a task has its own worker process, which holds whole batches in memory. If
    `rows` comes directly from `map_slices` or this function, `func` is therefore fused into that
    step and runs one slice at a time.
    """
    (out_field,), (in_field,) = StructType.fromDDL(target), StructType.fromDDL(source)
    can_fuse = rows in _MAPPED and not rows.is_cached
    if (
        not can_fuse
        or in_field not in rows.schema.fields
        or out_field.name in rows.columns
    ):
        values = F.col(in_field.name).cast(in_field.dataType)
        return rows.withColumn(
            out_field.name, F.arrow_udf(func, out_field.dataType)(values)
        )
    upstream_df, run = _MAPPED[rows]

    def run_and_derive(batches: Batches) -> Batches:
        for batch in _slice_batches(run(batches)):
            yield batch.append_column(out_field.name, func(batch[in_field.name]))

    return _map_in_arrow(
        upstream_df, run_and_derive, StructType([*rows.schema, out_field])
    )


def group_consecutive_rows(batches: Batches, keys: Sequence[str]) -> Iterator[Batches]:
    """Yield an iterator of batches for each run of consecutive rows with equal `keys`."""

    def split_by_key() -> Iterator[tuple]:
        for batch in batches:
            key_columns = [to_numpy(batch[key]) for key in keys]
            boundaries = [
                *np.flatnonzero(run_start_mask(*key_columns)).tolist(),
                len(batch),
            ]
            for start, end in itertools.pairwise(boundaries):
                yield [column[start] for column in key_columns], batch.slice(
                    start, end - start
                )

    for _, group in itertools.groupby(split_by_key(), key=lambda pair: pair[0]):
        yield (batch_slice for _, batch_slice in group)


def _map_in_arrow(
    rows: DataFrame, run: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    mapped = rows.mapInArrow(run, schema)
    _MAPPED[mapped] = rows, run
    return mapped


def _slice_batches(batches: Batches) -> Batches:
    for batch in filter(len, batches):
        if batch.nbytes <= SLICE_BYTES:
            yield batch
            continue
        offsets = lengths_to_offsets(sum(map(_estimate_row_bytes, batch.columns)))[:-1]
        boundaries = [
            *np.flatnonzero(run_start_mask(offsets // SLICE_BYTES)).tolist(),
            len(batch),
        ]
        for start, end in itertools.pairwise(boundaries):
            yield batch.slice(start, end - start)


def _estimate_row_bytes(column: pa.Array) -> np.ndarray:
    if pa.types.is_list(column.type):
        return 8 * to_numpy(column.value_lengths().fill_null(0)).astype(np.int64)
    if column.type in (pa.string(), pa.binary(), pa.large_string(), pa.large_binary()):
        return to_numpy(pc.binary_length(column).fill_null(0))
    return np.full(len(column), 8)


def _cast_to_arrow(column: Sequence, kind: pa.DataType) -> pa.Array:
    if isinstance(column, np.ndarray):
        column = to_arrow(column)
    return column.cast(kind) if isinstance(column, pa.Array) else pa.array(column, kind)
