"""Queries that run the sales and amenity loads and return the loaded data."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flatscope.functions.geo import has_coordinates
from flatscope.operators.columns import union_by_name
from flatscope.plans import amenity_loads, runs, sale_loads
from flatscope.queries.context import DEFAULT_RUN_DATE, QueryContext
from flatscope.schemas import (
    CORE_SCHEMAS,
    DERIVED_COLUMNS,
    LOCATION_COLUMNS,
    SALE_COLUMNS,
    SALE_KEY,
    SCHOOL_MUTABLE_COLUMNS,
    SCHOOL_IMMUTABLE_COLUMNS,
)
from flatscope.session import run_concurrently, create_local_df
from flatscope.storage.scratch import scratch_folder
from flatscope.storage.warehouse import Warehouse

_SCHOOL_COLUMNS = [
    "name AS school_name",
    *SCHOOL_IMMUTABLE_COLUMNS,
    *SCHOOL_MUTABLE_COLUMNS,
    *LOCATION_COLUMNS,
]


def initial_setup_run(
    spark: SparkSession, input_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Initialise a warehouse and count total rows and rows with coordinates in each of its 15 core tables."""
    warehouse = runs.run_initial_setup(
        spark, input_dir, scratch_folder(spark), run_date
    )
    dfs = [
        create_local_df(
            spark,
            [(name, None) for name in CORE_SCHEMAS],
            "table_name string, is_located boolean",
        )
    ]
    for name in CORE_SCHEMAS:
        table = warehouse.table(name).read()
        is_located = has_coordinates() if "latitude" in table.columns else F.lit(False)
        dfs.append(
            table.select(
                F.lit(name).alias("table_name"), is_located.alias("is_located")
            )
        )
    return (
        union_by_name(dfs)
        .groupBy("table_name")
        .agg(
            F.count("is_located").alias("row_count"),
            F.count_if("is_located").alias("located"),
        )
    )


def daily_run(
    spark: SparkSession, input_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Run the daily pipeline and return all warehouse sales, labelled as previously stored or newly landed."""
    flats = runs.run_daily(
        spark, input_dir, scratch_folder(spark), run_date
    ).flats.read()
    return flats.select(
        F.when(F.col("row_id").isNull(), "stored").otherwise("landed").alias("origin"),
        F.coalesce("row_id", "flat_id").alias("source_id"),
        *[
            "flat_id",
            "transaction_month",
            "town",
            "resale_price",
            "postal",
            *LOCATION_COLUMNS,
            *DERIVED_COLUMNS,
        ],
    )


def resale_backfill_load(spark: SparkSession, input_dir: str) -> DataFrame:
    """Validate, deduplicate and stage the full sales history from all listed datasets."""
    ctx = QueryContext(spark, input_dir)
    return sale_loads.stage_sales(ctx.trial_warehouse(), ctx.listed_sales())


def resale_live_load(
    spark: SparkSession, input_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Incrementally stage new sales for the current and previous month from the live dataset."""
    ctx = QueryContext(spark, input_dir)
    live_rows = sale_loads.filter_live_rows(
        ctx.read_checked("resale_rows"), ctx.datasets(), run_date
    )
    return sale_loads.stage_sales(ctx.trial_warehouse(["stg_resale_prices"]), live_rows)


def resale_file_load(spark: SparkSession, input_dir: str) -> DataFrame:
    """Validate, deduplicate and stage sales from CSV files, and return the keys of the inserted rows."""
    ctx = QueryContext(spark, input_dir)
    files = ctx.read_checked("resale_files")
    return sale_loads.stage_sale_files(
        ctx.trial_warehouse(["stg_resale_prices"]), files
    ).select(*SALE_KEY)


def resale_geocode_load(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the backfilled sales that were successfully geocoded and appended to the warehouse."""
    ctx = QueryContext(spark, input_dir)
    warehouse = ctx.trial_warehouse()
    sale_loads.stage_sales(warehouse, ctx.listed_sales())
    added = sale_loads.geocode_new_sales(
        warehouse, ctx.read("geocoder_responses")
    ).added
    return added.select("row_id", *SALE_COLUMNS, "postal", *LOCATION_COLUMNS)


def station_load(
    spark: SparkSession, input_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Load and deduplicate open stations, adding geocoded coordinates where available."""
    stations = (
        _build_warehouse_with_stations(QueryContext(spark, input_dir), run_date)
        .table("int_mrts")
        .read()
    )
    return stations.selectExpr("name AS station", "opening_date", *LOCATION_COLUMNS)


def unlocated_stations(
    spark: SparkSession, input_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return loaded stations that are missing a coordinate and so cannot be matched to nearby flats."""
    stations = (
        _build_warehouse_with_stations(QueryContext(spark, input_dir), run_date)
        .table("unlocated_stations")
        .read()
    )
    return stations.selectExpr("name AS station", "opening_date")


def park_load(spark: SparkSession, input_dir: str) -> DataFrame:
    """Load and deduplicate parks from GeoJSON files, parsing names from the feature descriptions."""
    ctx = QueryContext(spark, input_dir)
    warehouse = ctx.trial_warehouse()
    amenity_loads.load_parks(warehouse, ctx.read_checked("amenity_files"))
    return (
        warehouse.table("int_parks")
        .read()
        .selectExpr("name AS park", *LOCATION_COLUMNS)
    )


def reservoir_load(spark: SparkSession, input_dir: str) -> DataFrame:
    """Load and deduplicate reservoirs, converting centroids from projected coordinates to degrees."""
    ctx = QueryContext(spark, input_dir)
    warehouse = ctx.trial_warehouse()
    amenity_loads.load_reservoirs(warehouse, ctx.read_checked("amenity_files"))
    return (
        warehouse.table("stg_reservoirs")
        .read()
        .selectExpr("name AS reservoir", *LOCATION_COLUMNS)
    )


def school_load(spark: SparkSession, input_dir: str) -> DataFrame:
    """Merge primary schools from successive downloads and geocode them by postal code."""
    return _merged_schools(QueryContext(spark, input_dir), history=[]).selectExpr(
        *_SCHOOL_COLUMNS
    )


def school_refresh_merge(spark: SparkSession, input_dir: str) -> DataFrame:
    """Upsert new downloads into the stored schools, labelling each row as updated, kept or inserted."""
    merged = _merged_schools(
        QueryContext(spark, input_dir), history=["stg_pri_schools", "int_pri_schools"]
    )
    return merged.withColumn("stored_id", _stored_id()).selectExpr(
        "stored_id", *_SCHOOL_COLUMNS, "action"
    )


def supermarket_load(spark: SparkSession, input_dir: str) -> DataFrame:
    """Merge supermarkets from successive licence lists on address and geocode them by postal code."""
    merged = _merged_supermarkets(QueryContext(spark, input_dir), history=[])
    return merged.selectExpr(
        "premise_address", "name AS business_name", "postal_code", *LOCATION_COLUMNS
    )


def supermarket_refresh_merge(spark: SparkSession, input_dir: str) -> DataFrame:
    """Upsert new licence lists into the stored supermarkets, labelling each row as updated, kept or inserted."""
    merged = _merged_supermarkets(
        QueryContext(spark, input_dir), history=["stg_supermarkets", "int_supermarkets"]
    )
    return merged.withColumn("stored_id", _stored_id()).selectExpr(
        "stored_id",
        "premise_address",
        "name AS business_name",
        *LOCATION_COLUMNS,
        "action",
    )


def station_park_refresh(
    spark: SparkSession, input_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return all stations and parks after an insert-only refresh. New rows have a null ``stored_id``."""
    ctx = QueryContext(spark, input_dir)
    warehouse = ctx.trial_warehouse(["stg_mrts", "int_mrts", "stg_parks", "int_parks"])
    kinds = ["mrt", "park"]
    files = ctx.read_checked("amenity_files")
    existing_ids = warehouse.amenities(kinds).selectExpr(
        "kind", "amenity_id", "amenity_id AS stored_id"
    )
    run_concurrently(
        spark,
        [
            lambda: amenity_loads.load_stations(
                warehouse, files, ctx.read("geocoder_responses"), run_date
            ),
            lambda: amenity_loads.load_parks(warehouse, files),
        ],
    )
    refreshed = warehouse.amenities(kinds).join(
        existing_ids, ["kind", "amenity_id"], "left"
    )
    return refreshed.select(
        "stored_id", "kind", "name", "opening_date", *LOCATION_COLUMNS
    )


def _build_warehouse_with_stations(ctx: QueryContext, run_date: date) -> Warehouse:
    warehouse = ctx.trial_warehouse()
    files = ctx.read_checked("amenity_files")
    amenity_loads.load_stations(
        warehouse, files, ctx.read("geocoder_responses"), run_date
    )
    return warehouse


def _merged_schools(ctx: QueryContext, history: list[str]) -> DataFrame:
    rows = ctx.read_checked("school_rows")
    return amenity_loads.load_schools(
        ctx.trial_warehouse(history), rows, ctx.read("geocoder_responses")
    )


def _merged_supermarkets(ctx: QueryContext, history: list[str]) -> DataFrame:
    rows = ctx.read_checked("supermarket_rows")
    return amenity_loads.load_supermarkets(
        ctx.trial_warehouse(history), rows, ctx.read("geocoder_responses")
    )


def _stored_id() -> Column:
    return F.when(F.col("action") != "inserted", F.col("amenity_id"))
