"""Streaming versions of the batch loads.

Rows are deduplicated against the stored tables rather than in streaming state. As a result, no
watermark drops late data, state does not grow with history, and streaming and batch loads can
alternate on the same warehouse. Static inputs are re-read for each micro-batch, so a long-running
stream picks up new datasets, geocoder responses and CPI releases.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from flatscope.plans.amenity_loads import stage_schools
from flatscope.plans.enrichment import with_derived_columns
from flatscope.plans.sale_loads import (
    filter_by_datasets,
    geocode_new_sales,
    stage_sales,
)
from flatscope.sources.inputs import Inputs
from flatscope.storage.warehouse import Warehouse
from flatscope.streaming.runner import StreamOptions, start_stream


def start_sale_ingest(
    inputs: Inputs, warehouse: Warehouse, options: StreamOptions
) -> StreamingQuery:
    """Start a stream that deduplicates and stages newly landed sales and quarantines invalid rows."""

    def stage_batch(batch_df: DataFrame) -> None:
        stage_sales(warehouse, filter_by_datasets(batch_df, inputs.datasets()))

    return start_stream(
        inputs.stream("resale_rows", options.files_per_batch), stage_batch, options
    )


def start_sale_enrichment(
    inputs: Inputs, warehouse: Warehouse, options: StreamOptions
) -> StreamingQuery:
    """Start a stream that stages, geocodes, enriches and loads newly landed sales into the warehouse.

    Each micro-batch only appends its own sales and pairs. Real prices with no CPI value yet are backfilled by
    ``enrich_warehouse``, which may run concurrently. No other job may load sales while this stream is running.
    """

    def load_batch(batch_df: DataFrame) -> None:
        stage_sales(warehouse, filter_by_datasets(batch_df, inputs.datasets()))
        enrich = partial(
            with_derived_columns,
            warehouse=warehouse,
            index=inputs.index(),
            landmark=inputs.landmark(),
        )
        geocode_new_sales(warehouse, inputs.read("geocoder_responses"), enrich)

    return start_stream(
        inputs.stream("resale_rows", options.files_per_batch), load_batch, options
    )


def start_school_upsert(
    inputs: Inputs, warehouse: Warehouse, options: StreamOptions
) -> StreamingQuery:
    """Start a stream that upserts primary schools into staging. Downloads may arrive out of order."""
    downloads = inputs.stream("school_rows", options.files_per_batch)
    return start_stream(downloads, partial(stage_schools, warehouse), options)
