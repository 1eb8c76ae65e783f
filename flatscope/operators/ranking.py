"""Global ranking without shuffling the whole table into a single partition."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flatscope.functions.text import ordinal_encode
from flatscope.operators.joins import lookup_join
from flatscope.session import create_local_df
from flatscope.storage.scratch import materialize

MAX_INLINE_CATEGORIES = 100


def with_preceding_weight(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Add ``below``, the cumulative ``weight`` of all preceding rows. ``order_by`` must be a unique sort key.

    Rows are range-partitioned. Each partition computes its own running sum, offset by the totals
    of the preceding partitions, so only one number per partition is collected to the driver.
    """
    partitioned = materialize(
        df.repartitionByRange(*order_by).withColumn("_range", F.spark_partition_id())
    )
    totals = dict(partitioned.groupBy("_range").sum("weight").collect())
    offsets = list(
        accumulate(
            (
                totals.get(partition_id, 0)
                for partition_id in range(max(totals, default=0))
            ),
            initial=0,
        )
    )
    window = (
        Window.partitionBy("_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    preceding_weight = (
        F.get(F.lit(offsets), "_range") + F.sum("weight").over(window) - F.col("weight")
    )
    return partitioned.withColumn("below", preceding_weight).drop("_range")


def with_row_number(
    df: DataFrame, order_by: Sequence[str], output_column: str
) -> DataFrame:
    """Add a zero-based global row number. ``order_by`` must be a unique sort key."""
    numbered = with_preceding_weight(df.withColumn("weight", F.lit(1)), order_by)
    return numbered.drop("weight").withColumnRenamed("below", output_column)


def with_serial_ids(
    df: DataFrame, id_column: str, last_id: int
) -> tuple[DataFrame, int]:
    """Assign consecutive ids after ``last_id`` in arbitrary order, and return the DataFrame and the new last id.

    The input is materialized, and each id is the row's index in its file offset by the row counts of earlier files.
    This avoids shuffling the rows, is deterministic across task retries, and collects one count per partition.
    """
    materialized = materialize(df).select(
        "*", F.col("_metadata.file_name").alias("_file"), "_metadata.row_index"
    )
    row_counts = sorted(materialized.groupBy("_file").count().collect())
    *start_ids, next_id = accumulate(
        (count for _, count in row_counts), initial=last_id + 1
    )
    offsets = create_local_df(
        df.sparkSession,
        zip((name for name, _ in row_counts), start_ids),
        "_file string, _first bigint",
    )
    joined = materialized.join(F.broadcast(offsets), "_file")
    return (
        joined.select(
            *df.columns, (F.col("_first") + F.col("row_index")).alias(id_column)
        ),
        next_id - 1,
    )


def with_category_code(
    df: DataFrame, column: str, code_column: str, categories: DataFrame
) -> DataFrame:
    """Add ``code_column``, the value's zero-based index in the sorted distinct ``categories``, or -1 for null.

    Low-cardinality categories are inlined in the expression. Larger sets are ranked and joined.
    """
    distinct = categories.select(column).dropna().distinct()
    inline_values = [
        row[0] for row in distinct.orderBy(column).take(MAX_INLINE_CATEGORIES + 1)
    ]
    if 0 < len(inline_values) <= MAX_INLINE_CATEGORIES:
        encoded = df.withColumn(
            code_column, ordinal_encode(F.col(column), inline_values)
        )
    else:
        codes = with_row_number(distinct, [column], code_column).withColumn(
            code_column, F.col(code_column).cast("int")
        )
        encoded = lookup_join(df, codes, [column])
    return encoded.fillna({code_column: -1})
