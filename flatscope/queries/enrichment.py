"""Queries that enrich the stored sales with real prices, distances and nearby amenities."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flatscope.operators.columns import union_by_name
from flatscope.plans import amenity_loads, audits, enrichment, proximity, runs
from flatscope.plans.history import AMENITY_HISTORY_TABLES
from flatscope.queries.context import DEFAULT_RUN_DATE, INTEGRATED_TABLES, QueryContext
from flatscope.schemas import COUNT_COLUMNS, DERIVED_COLUMNS
from flatscope.sources.cpi import get_first_published_index
from flatscope.storage.scratch import scratch_folder
from flatscope.storage.warehouse import Warehouse


def warehouse_enrichment_run(spark: SparkSession, input_dir: str) -> DataFrame:
    """Run the full enrichment and return each flat's real price, CBD distance and four amenity counts."""
    context = QueryContext(spark, input_dir)
    warehouse = context.trial_warehouse(INTEGRATED_TABLES)
    enrichment.enrich_warehouse(warehouse, context.index(), context.landmark())
    return warehouse.flats.read().select("flat_id", *DERIVED_COLUMNS)


def daily_run_restart(spark: SparkSession, input_dir: str) -> DataFrame:
    """Simulate a failure between two enrichment writes, restart, and compare the stored counts with the pairs.

    The first attempt completes the stations and stops after writing the school pairs. The second
    resumes using only the state in the warehouse folder.
    """
    first_attempt = QueryContext(spark, input_dir).trial_warehouse(INTEGRATED_TABLES)
    enrichment.count_amenities(first_attempt, ["mrt"])
    enrichment.store_pairs(first_attempt, ["school"])

    warehouse = Warehouse(spark, first_attempt.folder)
    enrichment.count_amenities(warehouse)

    counts = proximity.unpivot_amenity_counts(warehouse.flats.read())
    return (
        union_by_name(
            [
                counts,
                warehouse.pairs().select(
                    "flat_id", "kind", F.lit(True).alias("is_pair")
                ),
            ]
        )
        .groupBy("flat_id", "kind")
        .agg(
            F.max("count").alias("stored_count"), F.count("is_pair").alias("pair_rows")
        )
    )


def amenity_refresh_run(
    spark: SparkSession, input_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Refresh the amenities, pairs and counts of an enriched warehouse, and return the changes per flat and kind."""
    warehouse = _build_warehouse_with_pairs(QueryContext(spark, input_dir))
    before_refresh = warehouse.flats.read(), warehouse.pairs()
    runs.run_amenity_refresh(spark, input_dir, warehouse.folder, run_date)
    return audits.diff_pairs(*before_refresh, warehouse.flats.read(), warehouse.pairs())


def stored_pair_price_view(
    spark: SparkSession, input_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return flats with their stored pairs and counts, joined to the amenity details from a later refresh."""
    context = QueryContext(spark, input_dir)
    warehouse = _build_warehouse_with_pairs(context)
    amenity_loads.load_all(context, warehouse, run_date)
    return proximity.read_stored_price_view(Warehouse(spark, warehouse.folder))


def real_price_update(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each sale's price deflated by the latest CPI; null where its month has no usable value yet."""
    context = QueryContext(spark, input_dir)
    cpi = context.index()
    flats = _updated_flats(context, partial(enrichment.with_real_price, index=cpi))
    return enrichment.with_cpi(flats, cpi).select("flat_id", "cpi", "real_resale_price")


def real_price_retry(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return real prices from each month's first published CPI value, ignoring revisions, with the release id."""
    context = QueryContext(spark, input_dir)
    cpi = get_first_published_index(context.read("cpi_responses"))
    flats = _updated_flats(context, partial(enrichment.with_real_price, index=cpi))
    return flats.selectExpr(
        "flat_id", "cpi_response_id AS response_id", "real_resale_price"
    )


def cbd_distance_update(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each flat's great-circle distance to the CBD landmark."""
    context = QueryContext(spark, input_dir)
    flats = _updated_flats(
        context, partial(enrichment.with_cbd_distance, landmark=context.landmark())
    )
    return flats.select("flat_id", "distance_from_cbd")


def amenity_radius_pairs(spark: SparkSession, input_dir: str) -> DataFrame:
    """Pair flats with the stations, schools, parks and supermarkets within 2 km; store, validate and export the pairs."""
    warehouse = QueryContext(spark, input_dir).trial_warehouse(INTEGRATED_TABLES)
    enrichment.store_pairs(warehouse)
    runs.run_pair_export(spark, warehouse.folder, scratch_folder(spark))
    return warehouse.pairs().select("flat_id", "amenity_id", "kind", "distance_km")


def amenity_radius_counts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count the stations, schools, parks and supermarkets within 2 km of each flat, including zero counts."""
    return (
        QueryContext(spark, input_dir)
        .counted_flats()
        .select("flat_id", *COUNT_COLUMNS.values())
    )


def nearby_station_lists(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each flat's stations within 2 km as parallel lists of ids and distances, nearest first."""
    context = QueryContext(spark, input_dir)
    return proximity.station_lists(context.read("flats"), context.read("amenities"))


def amenity_price_view(spark: SparkSession, input_dir: str) -> DataFrame:
    """Join flats to the details of their amenities within 2 km, keeping flats that have none of a kind."""
    context = QueryContext(spark, input_dir)
    return proximity.build_price_view(context.read("flats"), context.read("amenities"))


def nearest_amenity_in_radius(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each flat's nearest station and nearest supermarket within 2 km, along with its unit price."""
    context = QueryContext(spark, input_dir)
    return proximity.nearest_by_flat(context.read("flats"), context.read("amenities"))


def _build_warehouse_with_pairs(context: QueryContext) -> Warehouse:
    warehouse = context.trial_warehouse(["int_resale_prices", *AMENITY_HISTORY_TABLES])
    enrichment.count_amenities(warehouse)
    return warehouse


def _updated_flats(
    context: QueryContext, transform: enrichment.FillTransform
) -> DataFrame:
    warehouse = context.trial_warehouse(["int_resale_prices"])
    enrichment.update_flats(warehouse, transform)
    return warehouse.flats.read()
