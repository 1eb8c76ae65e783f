"""Fault injection helpers for Structured Streaming tests."""

import shutil
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.streaming import DataStreamWriter
from tests.support import SimulatedJobFailure


def _fail_after_each_batch(original_foreach_batch: Callable) -> Callable:
    def patched_foreach_batch(
        writer: DataStreamWriter, write_batch: Callable
    ) -> DataStreamWriter:
        def write_and_fail(batch_df, batch_id) -> None:
            write_batch(batch_df, batch_id)
            raise SimulatedJobFailure()

        return original_foreach_batch(writer, write_and_fail)

    return patched_foreach_batch
