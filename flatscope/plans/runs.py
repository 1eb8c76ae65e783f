"""Entry points for scheduled jobs. Each takes directory paths and is safe to retry after a failure."""

from collections.abc import Callable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from flatscope.ml.forest import DEFAULT_FOREST, ForestModel, ForestSettings
from flatscope.ml.imported import ImportedForest
from flatscope.ml.store import ModelStore
from flatscope.plans import (
    amenity_loads,
    amenity_reports,
    market_reports,
    sale_loads,
    training,
    valuation,
)
from flatscope.plans.amenity_reports import Neighbourhoods
from flatscope.plans.enrichment import check_pairs, enrich_warehouse, refresh_pairs
from flatscope.plans.features import ModelDataset
from flatscope.plans.history import (
    AMENITY_HISTORY_TABLES,
    SALE_HISTORY_TABLES,
    import_history,
)
from flatscope.plans.proximity import read_stored_price_view
from flatscope.schemas import CORE_SCHEMAS
from flatscope.session import run_concurrently
from flatscope.sources.inputs import Inputs
from flatscope.storage.scratch import materialize
from flatscope.storage.versions import publish_csv, publish_tables
from flatscope.storage.warehouse import Warehouse


def run_initial_setup(
    spark: SparkSession, input_dir: str, warehouse_dir: str, run_date: date
) -> Warehouse:
    """Load all amenity sources, backfill and geocode sales from the listed datasets, and create any missing tables."""
    inputs = Inputs(spark, input_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    sales = inputs.read_checked("resale_rows")
    responses = inputs.read_checked("geocoder_responses")

    def backfill_sales() -> None:
        sale_loads.stage_sales(
            warehouse, sale_loads.filter_by_datasets(sales, inputs.datasets())
        )
        sale_loads.geocode_new_sales(warehouse, responses)

    run_concurrently(
        spark,
        [backfill_sales, partial(amenity_loads.load_all, inputs, warehouse, run_date)],
    )
    run_concurrently(spark, [warehouse.table(name).create for name in CORE_SCHEMAS])
    return warehouse


def run_amenity_refresh(
    spark: SparkSession, input_dir: str, warehouse_dir: str, run_date: date
) -> Warehouse:
    """Merge the latest downloads into the stored amenities, then refresh all pairs and counts."""
    inputs = Inputs(spark, input_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    import_history(inputs, warehouse, AMENITY_HISTORY_TABLES)
    amenity_loads.load_all(inputs, warehouse, run_date)
    refresh_pairs(warehouse)
    check_pairs(warehouse)
    return warehouse


def run_file_load(spark: SparkSession, input_dir: str, warehouse_dir: str) -> Warehouse:
    """Stage new sales from newly landed CSV files. The next daily run geocodes and enriches them."""
    inputs = Inputs(spark, input_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    import_history(inputs, warehouse, SALE_HISTORY_TABLES)
    sale_loads.stage_sale_files(warehouse, inputs.read_checked("resale_files"))
    return warehouse


def run_daily(
    spark: SparkSession,
    input_dir: str,
    warehouse_dir: str,
    run_date: date,
    model_dir: str | None = None,
    report_dir: str | None = None,
) -> Warehouse:
    """Stage, geocode and enrich the latest sales. Retrain if ``model_dir`` is set and report if ``report_dir`` is set.

    A warehouse that does not exist yet is bootstrapped from the landed ``flats`` and ``amenities``.
    """
    inputs = Inputs(spark, input_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    sales = inputs.read_checked("resale_rows")
    responses = inputs.read_checked("geocoder_responses")
    import_history(inputs, warehouse)

    sale_loads.stage_sales(
        warehouse, sale_loads.filter_live_rows(sales, inputs.datasets(), run_date)
    )
    sale_loads.geocode_new_sales(warehouse, responses)
    enrich_warehouse(warehouse, inputs.index(), inputs.landmark())

    # These jobs are independent, so a training failure does not block the daily report.
    downstream_jobs = [(run_model_training, model_dir), (run_price_report, report_dir)]
    run_concurrently(
        spark,
        [
            partial(job, spark, warehouse_dir, path)
            for job, path in downstream_jobs
            if path
        ],
    )
    return warehouse


def run_pair_export(spark: SparkSession, warehouse_dir: str, output_dir: str) -> None:
    """Check that every stored pair has an existing amenity and a distance, then export the station pairs as CSV."""
    warehouse = Warehouse(spark, warehouse_dir)
    check_pairs(warehouse)
    publish_csv(warehouse.pairs(["mrt"]).drop("kind"), output_dir)


def run_model_training(
    spark: SparkSession,
    warehouse_dir: str,
    model_dir: str,
    settings: ForestSettings = DEFAULT_FOREST,
) -> dict[str, DataFrame]:
    """Train new versions of both price models and publish their results under ``<model_dir>/results``."""
    dataset = ModelDataset.of(Warehouse(spark, warehouse_dir).flats.read())
    return training.train_and_publish(
        ModelStore(spark, model_dir), dataset, f"{model_dir}/results", settings
    )


def run_forest_validation(
    spark: SparkSession,
    warehouse_dir: str,
    model_dir: str,
    settings: ForestSettings = DEFAULT_FOREST,
) -> dict[str, DataFrame]:
    """Run out-of-bag validation of the forest and publish the predictions and R2 under ``<model_dir>/out_of_bag``."""
    dataset = ModelDataset.of(Warehouse(spark, warehouse_dir).flats.read())
    return training.validate_and_publish(
        dataset.rows, f"{model_dir}/out_of_bag", settings
    )


def run_price_report(
    spark: SparkSession, warehouse_dir: str, report_dir: str, stored_pairs: bool = False
) -> dict[str, DataFrame]:
    """Compute the sixteen report tables from a single warehouse snapshot and replace the previous set.

    Tables share one radius join against the current amenities, or use the stored pairs if ``stored_pairs`` is set.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    flats = materialize(warehouse.flats.read().select(*market_reports.REPORTED_COLUMNS))
    if stored_pairs:
        neighbourhoods = Neighbourhoods.from_view(
            materialize(read_stored_price_view(warehouse))
        )
    else:
        neighbourhoods = Neighbourhoods.for_all_reports(flats, warehouse.amenities())
    bins = materialize(amenity_reports.distance_bins(neighbourhoods))
    towns = market_reports.collect_top_town_names(flats)
    # Schedule the slowest tables first so that faster ones can use any idle capacity.
    builders: dict[str, Callable[[], DataFrame]] = {
        "price_by_school_programme": partial(
            amenity_reports.school_programme_boxes, neighbourhoods
        ),
        "price_by_school_category": partial(
            amenity_reports.school_category_boxes, neighbourhoods
        ),
        "price_by_amenity_count": partial(amenity_reports.count_boxes, neighbourhoods),
        "school_distance_price_line": partial(
            amenity_reports.school_line, neighbourhoods
        ),
        "station_price_extremes": partial(
            amenity_reports.station_league, neighbourhoods
        ),
        "park_price_extremes": partial(amenity_reports.park_league, neighbourhoods),
        "nearest_distance_price_bins": lambda: bins,
        "nearest_distance_price_line": partial(amenity_reports.distance_lines, bins),
        "top_town_price_boxes": partial(market_reports.town_boxes, flats, towns),
        "town_flat_type_prices": partial(market_reports.town_type_prices, flats, towns),
        "monthly_price_trend": partial(market_reports.monthly_trend, flats),
        "floor_area_histogram": partial(market_reports.area_histogram, flats),
        "cbd_distance_histogram": partial(market_reports.cbd_histogram, flats),
        "cbd_price_line": partial(market_reports.cbd_line, flats),
        "price_by_lease_start": partial(market_reports.lease_start_prices, flats),
        "price_by_remaining_lease": partial(
            market_reports.remaining_lease_prices, flats
        ),
    }
    return publish_tables(spark, report_dir, builders)


def run_valuation_training(
    spark: SparkSession,
    input_dir: str,
    warehouse_dir: str,
    model_dir: str,
    settings: ForestSettings = DEFAULT_FOREST,
) -> int:
    """Train the valuation forest on the warehouse's sales and return its new version."""
    inputs = Inputs(spark, input_dir)
    flats = Warehouse(spark, warehouse_dir).flats.read()
    examples = valuation.build_sale_examples(
        flats, inputs.valuation_amenities(), inputs.read("town_regions")
    )
    return valuation.train_valuation_model(
        ModelStore(spark, model_dir), examples, settings
    )


def run_valuation(
    spark: SparkSession, input_dir: str, model_dir: str, output_dir: str
) -> DataFrame:
    """Score every request with the latest saved forest, without retraining, and export the results as CSV."""
    load_model = partial(
        ModelStore(spark, model_dir).load, valuation.VALUATION_MODEL, ForestModel
    )
    return _run_valuation(Inputs(spark, input_dir), load_model, output_dir)


def run_imported_valuation(
    spark: SparkSession, input_dir: str, output_dir: str, forest_dir: str | None = None
) -> DataFrame:
    """Score every request with a pretrained forest (the landed one by default) and export the results as CSV."""
    inputs = Inputs(spark, input_dir)
    nodes = (
        spark.read.parquet(forest_dir)
        if forest_dir
        else inputs.read_checked("valuation_forest")
    )
    return _run_valuation(
        inputs,
        partial(ImportedForest.from_nodes, nodes, valuation.VALUATION_FEATURES),
        output_dir,
    )


def _run_valuation(
    inputs: Inputs, load_model: Callable[[], valuation.Forest], output_dir: str
) -> DataFrame:
    requests = inputs.read_checked("valuation_requests")
    amenities = inputs.valuation_amenities()
    regions = inputs.read("town_regions")
    build_features = partial(
        valuation.request_features, requests, inputs.request_hits(), amenities, regions
    )
    features, model = run_concurrently(inputs.spark, [build_features, load_model])
    predictions = materialize(valuation.price_requests(features, model))
    publish_csv(predictions, output_dir)
    return predictions
