"""Lossless pre-shuffle compression of rows that repeat the same list of values for several keys.

Pairs of flats within a block are one example. Only adjacent rows of an Arrow batch are bundled
together, so a bundle is never larger than a batch. Row order affects the number of bundles,
but not which rows they represent.
"""

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, StructField, StructType

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def bundle(df: DataFrame, key_column: str, *value_columns: str) -> DataFrame:
    """Pack bigint or double columns into arrays. Each bundle represents the cross product of its keys and values.

    The ``value_columns`` arrays are parallel. Every row is in exactly one bundle; a key may be in several.
    """
    df = df.select(key_column, *value_columns)
    schema = StructType(
        [StructField(field.name, ArrayType(field.dataType)) for field in df.schema]
    )
    return df.mapInArrow(_bundle_batches, schema)


def _bundle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        keys, *values = batch.columns
        row_indices = np.arange(len(batch))
        run_starts = np.flatnonzero(
            (row_indices == 0) | ~_equals_row(keys, row_indices - 1)
        )
        run_lengths = np.diff(run_starts, append=len(batch))

        previous_run_indices = row_indices - np.repeat(run_lengths, run_lengths)
        is_repeated = np.all(
            [_equals_row(column, previous_run_indices) for column in values], axis=0
        )
        starts_bundle = (
            np.diff(run_lengths, prepend=0) != 0
        ) | ~np.logical_and.reduceat(is_repeated, run_starts)

        key_offsets = pa.array(
            np.append(np.flatnonzero(starts_bundle), len(run_starts)), pa.int32()
        )
        value_offsets = pa.array(
            np.append(0, np.cumsum(run_lengths[starts_bundle])), pa.int32()
        )
        value_mask = pa.array(np.repeat(starts_bundle, run_lengths))
        value_lists = [
            pa.ListArray.from_arrays(value_offsets, column.filter(value_mask))
            for column in values
        ]
        key_lists = pa.ListArray.from_arrays(key_offsets, keys.take(run_starts))
        yield pa.record_batch([key_lists, *value_lists], batch.schema.names)


def _equals_row(column: pa.Array, other_indices: np.ndarray) -> np.ndarray:
    """Return whether each value is bitwise equal to its counterpart at ``other_indices``. Nulls compare equal."""
    bits = column.fill_null(0).to_numpy().view(np.int64)
    is_null = column.is_null().to_numpy(zero_copy_only=False)
    return (bits == bits[other_indices]) & (is_null == is_null[other_indices])
