"""Streams that maintain summary tables. Neither uses a watermark, so late data is always counted."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from flatscope.functions.housing import real_price
from flatscope.operators.merge import replace_by_key
from flatscope.plans.enrichment import with_cpi
from flatscope.plans.sale_loads import classify_arrival_timing
from flatscope.sources.inputs import Inputs
from flatscope.storage.scratch import materialize
from flatscope.storage.warehouse import Warehouse
from flatscope.streaming.runner import StreamOptions, start_stream

_TIMING_CATEGORIES = ["bad_month", "in_window", "late", "future"]
_LANDING_KEY = ["landing_day", "dataset_id"]


def start_monthly_prices(
    inputs: Inputs, warehouse: Warehouse, options: StreamOptions
) -> StreamingQuery:
    """Start a stream that maintains ``monthly_town_prices``. Its state is one running aggregate per month and town."""
    key_columns = ["transaction_month", "town"]
    table = warehouse.table("monthly_town_prices")
    cpi_df = inputs.index()
    aggregates = (
        inputs.stream("flats", options.files_per_batch)
        .dropna(subset=key_columns)
        .groupBy(*key_columns)
        .agg(F.count("*").alias("n"), F.avg("resale_price").alias("mean_price"))
    )

    def upsert_batch(batch_df: DataFrame) -> None:
        adjusted_df = with_cpi(batch_df, cpi_df).withColumn(
            "mean_real_price", real_price(F.col("mean_price"), F.col("cpi"))
        )
        table.update(
            partial(replace_by_key, incoming=materialize(adjusted_df), keys=key_columns)
        )

    return start_stream(aggregates, upsert_batch, options, output_mode="update")


def start_landing_monitor(
    inputs: Inputs, warehouse: Warehouse, options: StreamOptions
) -> StreamingQuery:
    """Maintain ``landing_counts``: rows per day and dataset, by arrival timing relative to the daily load window."""
    landings = inputs.stream("resale_rows", options.files_per_batch).select(
        F.to_date("landed_at").alias("landing_day"),
        "dataset_id",
        classify_arrival_timing().alias("timing"),
        "row_id",
    )
    return start_stream(
        landings, lambda batch_df: _count_landings(warehouse, batch_df), options
    )


def _count_landings(warehouse: Warehouse, batch_df: DataFrame) -> None:
    """Record each ``row_id`` in a stored bitmap, then recompute the counts for the days in the batch.

    Setting a bit is idempotent, so duplicates and replayed batches are counted once. A bitmap stores
    up to 64 ids in one long, whereas ``dropDuplicates`` would keep a state row per id.
    """
    bitmap_table = warehouse.table("landed_row_ids")
    counts_table = warehouse.table("landing_counts")
    bitmaps = batch_df.selectExpr(
        "*",
        "shiftright(row_id, 6) AS id_block",
        "shiftleft(1L, int(row_id & 63)) AS id_bits",
    )
    appended_bitmaps = bitmap_table.append(
        _merge_bitmaps(bitmaps).sortWithinPartitions("landing_day")
    )
    affected_days = appended_bitmaps.agg(F.collect_set("landing_day")).first()[0]

    n_ids = F.bit_count("id_bits")
    timing_counts = (
        F.sum(F.when(F.col("timing") == name, n_ids).otherwise(0)).alias(f"n_{name}")
        for name in _TIMING_CATEGORIES
    )
    affected_bitmaps = _merge_bitmaps(
        bitmap_table.read().where(F.col("landing_day").isin(affected_days))
    )
    updated_counts = materialize(
        affected_bitmaps.groupBy(*_LANDING_KEY).agg(
            F.sum(n_ids).alias("n_rows"), *timing_counts
        )
    )
    counts_table.update(
        partial(replace_by_key, incoming=updated_counts, keys=_LANDING_KEY)
    )


def _merge_bitmaps(bitmaps: DataFrame) -> DataFrame:
    return bitmaps.groupBy(*_LANDING_KEY, "timing", "id_block").agg(
        F.bit_or("id_bits").alias("id_bits")
    )
