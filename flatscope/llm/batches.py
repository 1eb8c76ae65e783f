"""Apply NumPy functions to whole texts in cache-sized slices of each Arrow batch."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

SLICE_BYTES = 1 << 18
SLICE_ROWS = 1024


def iter_text_slices(
    texts: pa.Array, max_bytes: int = SLICE_BYTES
) -> Iterator[tuple[slice, pa.Array]]:
    """Yield consecutive row slices with their texts as UTF-8 bytes, treating nulls as empty.

    A text larger than ``max_bytes`` gets its own slice.
    """
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    offsets = np.append(0, np.cumsum(pc.binary_length(texts).to_numpy()))
    start = 0
    while start < len(texts):
        max_stop = (
            int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1
        )
        row_slice = slice(start, min(max(max_stop, start + 1), start + SLICE_ROWS))
        yield row_slice, texts[row_slice]
        start = row_slice.stop


def map_text_batches(
    text: Column, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Column:
    """Apply ``func`` to text slices in an Arrow UDF. It must return one ``return_type`` value per text."""

    @F.arrow_udf(return_type)
    def map_slices(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(text_slice) for _, text_slice in iter_text_slices(texts)]
        )

    return map_slices(text.cast("string"))
