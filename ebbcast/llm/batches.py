"""Helpers for processing Arrow batches in Python with bounded memory."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Columns = Mapping[str, Any]

# Intermediate arrays take tens of bytes per byte of text, and are fastest if they fit in CPU cache.
_SLICE_SIZE = 1 << 20


def slice_batches(
    batches: Iterable[pa.RecordBatch], sized_by: str
) -> Iterator[pa.RecordBatch]:
    """Slice batches on row boundaries, to about a million bytes or list items in ``sized_by``."""
    for batch in batches:
        column = batch[sized_by]
        length_func = (
            pc.list_value_length if pa.types.is_list(column.type) else pc.binary_length
        )
        slice_ids = (
            np.cumsum(length_func(column).fill_null(0).to_numpy()) // _SLICE_SIZE
        )
        for start, end in pairwise([*find_run_starts(slice_ids), len(batch)]):
            yield batch.slice(start, end - start)


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each partition's batches. It yields zero or more name-to-column mappings."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            yield pa.RecordBatch.from_pydict(columns, arrow_schema)

    return df.mapInArrow(process_partition, schema)


def map_slices(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    sized_by: str = "text",
) -> DataFrame:
    """Apply ``func`` to every slice. Schema columns it omits are passed through from the input."""

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in slice_batches(batches, sized_by):
            yield {**dict(zip(batch.column_names, batch.columns)), **func(batch)}

    return map_batches(df, process_partition, schema)


def utf8_values(column: pa.Array) -> list[bytes]:
    """Return a column's strings as UTF-8 bytes, treating null as empty."""
    return column.cast(pa.large_binary()).fill_null(b"").to_pylist()


def find_run_starts(*keys: np.ndarray) -> np.ndarray:
    """Return the indices where any of the equal-length arrays changes value, including index 0."""
    is_run_start = np.ones(len(keys[0]), bool)
    is_run_start[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(is_run_start)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the bijective SplitMix64 finaliser."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)
