"""Helpers for building small test inputs and comparing results."""

import re
from collections.abc import Iterable, Iterator
from contextlib import contextmanager, redirect_stdout
from datetime import date, datetime
from io import StringIO
from pathlib import Path
from urllib.parse import urlparse

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from flatscope.ml import forest
from flatscope.queries.sql import build_statement
from flatscope.schemas import INPUT_SCHEMAS
from flatscope.storage import files

BROADCAST_THRESHOLD_KEY = "spark.sql.autoBroadcastJoinThreshold"
RUN_DATE = date(2024, 4, 25)
LANDED_AT = datetime(2024, 4, 20)

# Synthetic sale record; tests override fields as needed.
DEFAULT_SALE = {
    "town": "ALDERTON",
    "flat_type": "4 ROOM",
    "block": "1",
    "street_name": "ELM ST",
    "storey_range": "01 TO 03",
    "floor_area_sqm": 90.0,
    "flat_model": "Model A",
    "lease_commence_date": "1990",
    "remaining_lease": "65 years",
    "resale_price": 450_000.0,
}


def create_input_table(table_name: str, rows: Iterable[dict]) -> pa.Table:
    """Build an Arrow input table. Unless given, IDs count from 1, timestamps are LANDED_AT and other fields are null."""
    schema = to_arrow_schema(StructType.fromDDL(INPUT_SCHEMAS[table_name]))
    default_timestamps = {
        field.name: LANDED_AT for field in schema if pa.types.is_timestamp(field.type)
    }
    return pa.Table.from_pylist(
        [
            {schema.names[0]: row_id} | default_timestamps | row
            for row_id, row in enumerate(rows, 1)
        ],
        schema,
    )


def create_input_df(
    spark: SparkSession, table_name: str, rows: Iterable[dict]
) -> DataFrame:
    """Return the result of ``create_input_table`` as a DataFrame."""
    return spark.createDataFrame(
        create_input_table(table_name, rows),
        StructType.fromDDL(INPUT_SCHEMAS[table_name]),
    )


def write_inputs(input_dir: Path, tables: dict[str, Iterable[dict]]) -> str:
    """Write all input tables as Parquet and return the directory. Tables not provided are written empty."""
    input_dir.mkdir(parents=True, exist_ok=True)
    for name in INPUT_SCHEMAS:
        pq.write_table(
            create_input_table(name, tables.get(name, [])),
            input_dir / f"{name}.parquet",
        )
    return str(input_dir)


def run_sql(input_dir: str, query: str) -> pa.Table:
    """Run SQL in DuckDB over the input tables."""
    with duckdb.connect() as connection:
        for name in INPUT_SCHEMAS:
            path = Path(input_dir) / f"{name}.parquet"
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
        return connection.sql(query).to_arrow_table()


def run_named_query(input_dir: str, query_name: str) -> pa.Table:
    """Run the named SQL query in DuckDB and return its result."""
    return run_sql(input_dir, build_statement(query_name))


def to_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted with nulls first."""
    rows = [tuple(row) for row in (df.select(*columns) if columns else df).collect()]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = 1e-9,
) -> None:
    """Assert that columns and rows match, ignoring row order; floating-point values may differ by the tolerance."""
    actual = _sort_for_comparison(actual)
    expected = _sort_for_comparison(expected)
    assert actual.column_names == expected.column_names
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    for name in actual.column_names:
        left, right = actual[name], expected[name]
        assert (
            left.is_null().to_pylist() == right.is_null().to_pylist()
        ), f"nulls differ in {name}"
        if pa.types.is_list(left.type):
            assert (
                pc.list_value_length(left).to_pylist()
                == pc.list_value_length(right).to_pylist()
            ), name
            left, right = pc.list_flatten(left), pc.list_flatten(right)
        if pa.types.is_floating(left.type):
            np.testing.assert_allclose(
                left.to_numpy(), right.to_numpy(), tolerance, tolerance, err_msg=name
            )
        else:
            mismatches = [
                pair
                for pair in zip(left.to_pylist(), right.to_pylist())
                if pair[0] != pair[1]
            ]
            assert not mismatches, f"{name} differs, first in {mismatches[0]}"


def local(uri: str) -> Path:
    return Path(urlparse(uri).path)


def get_physical_plan(df: DataFrame) -> str:
    with redirect_stdout(StringIO()) as plan:
        df.explain("formatted")
    return plan.getvalue()


@contextmanager
def recorded_plans(spark: SparkSession) -> Iterator[list[str]]:
    """Capture the physical plan of every Parquet write and every collect inside the block."""
    plans, df_class = [], type(spark.range(0))
    original_collect = df_class.collect
    original_parquet = DataFrameWriter.parquet

    def record_plan(df: DataFrame) -> None:
        plans.append(
            spark._jvm.PythonSQLUtils.explainString(
                df._jdf.queryExecution(), "formatted"
            )
        )

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            df_class, "collect", lambda df: record_plan(df) or original_collect(df)
        )
        patch.setattr(
            DataFrameWriter,
            "parquet",
            lambda writer, path: record_plan(writer._df)
            or original_parquet(writer, path),
        )
        yield plans


@contextmanager
def spark_setting(spark: SparkSession, key: str, value: object) -> Iterator[None]:
    """Temporarily set a Spark config that tests otherwise leave at its default; the key is unset on exit."""
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.unset(key)


class SimulatedJobFailure(Exception):
    """Raised to simulate a killed job."""


@contextmanager
def stopping_before(write: str) -> Iterator[None]:
    """Fail a job between writing and publishing data whose marker path matches the ``write`` regex."""
    original_create_file = files.create_file

    def create_file_or_fail(spark: SparkSession, path: str, text: str = "") -> None:
        if re.search(write, path):
            raise SimulatedJobFailure()
        original_create_file(spark, path, text)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(files, "create_file", create_file_or_fail)
        yield


def _sort_for_comparison(data: DataFrame | pa.Table) -> pa.Table:
    """Sort by non-floating-point columns first, so that rounding errors cannot reorder rows."""
    table = data.toArrow() if isinstance(data, DataFrame) else data
    sort_fields = [
        field for field in table.schema if not pa.types.is_nested(field.type)
    ]
    sort_fields.sort(key=lambda field: pa.types.is_floating(field.type))
    return table.sort_by([(field.name, "ascending") for field in sort_fields])
