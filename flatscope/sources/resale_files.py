"""Parsers for sales landed as raw CSV text."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flatscope.functions.parsing import finite_number
from flatscope.schemas import SALE_DETAIL_COLUMNS
from flatscope.sources.documents import field_by_name, parse_csv

_NUMERIC_COLUMNS = ["floor_area_sqm", "resale_price"]


def read_sale_files(files_df: DataFrame) -> DataFrame:
    """Return ``file_id``, ``landed_at``, ``record_no`` and the sale columns, matched by header (null if missing)."""
    return (
        parse_csv(files_df)
        .select(
            "file_id",
            "landed_at",
            "record_no",
            field_by_name("month").alias("transaction_month"),
            *(field_by_name(column).alias(column) for column in SALE_DETAIL_COLUMNS),
        )
        .withColumns(
            {column: finite_number(F.col(column)) for column in _NUMERIC_COLUMNS}
        )
    )


def as_landed_rows(files_df: DataFrame) -> DataFrame:
    """Map all records, valid or not, to the ``resale_rows`` schema plus ``file_id``, with one dataset per file."""
    return read_sale_files(files_df).select(
        "file_id",
        F.col("record_no").cast("long").alias("row_id"),
        F.format_string("file %d", "file_id").alias("dataset_id"),
        "landed_at",
        F.col("transaction_month").alias("month"),
        *SALE_DETAIL_COLUMNS,
    )
