"""Queries for the price report tables. Unit price means price per square metre."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flatscope.operators.columns import union_by_name
from flatscope.plans import amenity_reports, market_reports, runs
from flatscope.plans.amenity_reports import (
    SCHOOL_CATEGORIES,
    SCHOOL_PROGRAMMES,
    WALKING_COUNT_KINDS,
    Neighbourhoods,
)
from flatscope.plans.enrichment import update_flats, with_cbd_distance, with_real_price
from flatscope.plans.proximity import NEAREST_KINDS, NEIGHBOURHOOD_KM, WALKING_KM
from flatscope.queries.context import INTEGRATED_TABLES, QueryContext
from flatscope.session import create_local_df
from flatscope.storage.scratch import materialize, scratch_folder


def price_report_run(spark: SparkSession, input_dir: str) -> DataFrame:
    """Write all 16 report tables and return the row count and sum of ``n`` for each."""
    ctx = QueryContext(spark, input_dir)
    warehouse = ctx.trial_warehouse(INTEGRATED_TABLES)
    cpi, landmark = ctx.index(), ctx.landmark()
    update_flats(
        warehouse,
        lambda flats: with_cbd_distance(with_real_price(flats, cpi), landmark),
    )
    tables = runs.run_price_report(spark, warehouse.folder, scratch_folder(spark))
    count_dfs = [
        table.select(F.lit(name).alias("report"), "n") for name, table in tables.items()
    ]
    report_names = create_local_df(spark, [(name,) for name in tables], "report string")
    return (
        union_by_name([*count_dfs, report_names])
        .groupBy("report")
        .agg(F.count("n").alias("row_count"), F.zeroifnull(F.sum("n")).alias("n_total"))
    )


def monthly_price_trend(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the mean nominal and inflation-adjusted price by month."""
    return market_reports.monthly_trend(QueryContext(spark, input_dir).deflated_flats())


def floor_area_histogram(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return a histogram of floor area with 50 equal-width bins."""
    return market_reports.area_histogram(_read_flats(spark, input_dir))


def cbd_distance_histogram(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return a histogram of distance to the central business district (CBD) with 50 equal-width bins."""
    return market_reports.cbd_histogram(
        QueryContext(spark, input_dir).flats_with_cbd_distance()
    )


def cbd_price_line(spark: SparkSession, input_dir: str) -> DataFrame:
    """Fit a least-squares regression of unit price on distance to the CBD."""
    return market_reports.cbd_line(
        QueryContext(spark, input_dir).flats_with_cbd_distance()
    )


def cbd_price_density(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count the flats used by ``cbd_price_line`` on a 100 by 100 grid of distance and unit price."""
    return market_reports.cbd_density(
        QueryContext(spark, input_dir).flats_with_cbd_distance()
    )


def cbd_price_bootstrap_band(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the 95% bootstrap confidence band for ``cbd_price_line``, evaluated at 100 distances."""
    return market_reports.cbd_confidence_band(
        QueryContext(spark, input_dir).flats_with_cbd_distance()
    )


def busiest_towns(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the top ten towns by sales count. The town reports are limited to these towns."""
    return market_reports.busiest_towns(_read_flats(spark, input_dir))


def top_town_price_boxes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return exact box-plot statistics of unit price for the top ten towns by sales count."""
    return market_reports.town_boxes(*_read_flats_and_top_towns(spark, input_dir))


def top_town_price_outliers(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return sales with a unit price outside the box-plot fences in the top ten towns by sales count."""
    return market_reports.town_outliers(*_read_flats_and_top_towns(spark, input_dir))


def approx_town_price_quartiles(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute approximate unit price quartiles for every town in a single pass."""
    return market_reports.approx_town_quartiles(_read_flats(spark, input_dir))


def town_flat_type_prices(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the mean unit price by flat type for the top ten towns by sales count, including empty combinations."""
    return market_reports.town_type_prices(*_read_flats_and_top_towns(spark, input_dir))


def price_by_lease_start(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the mean unit price by lease start year."""
    return market_reports.lease_start_prices(_read_flats(spark, input_dir))


def price_by_remaining_lease(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the mean unit price by reported or imputed remaining lease."""
    return market_reports.remaining_lease_prices(_read_flats(spark, input_dir))


def block_yearly_median_price(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the median real price by block and year, with coordinates and a scaled height for the price map."""
    return market_reports.block_medians(QueryContext(spark, input_dir).deflated_flats())


def price_by_amenity_count(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return box-plot statistics of unit price by the number of stations, schools or parks within 1 km."""
    return amenity_reports.count_boxes(
        _build_neighbourhoods(spark, input_dir, WALKING_COUNT_KINDS, WALKING_KM)
    )


def nearest_distance_price_bins(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the mean unit price in nine quantile bins of distance to the nearest station or supermarket."""
    return amenity_reports.distance_bins(
        _build_neighbourhoods(spark, input_dir, NEAREST_KINDS, NEIGHBOURHOOD_KM)
    )


def nearest_distance_price_line(spark: SparkSession, input_dir: str) -> DataFrame:
    """Fit separate trend lines to ``nearest_distance_price_bins`` for stations and supermarkets."""
    return amenity_reports.distance_lines(
        materialize(nearest_distance_price_bins(spark, input_dir))
    )


def nearest_distance_bootstrap_band(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the 95% bootstrap confidence band for each line in ``nearest_distance_price_line``."""
    return amenity_reports.distance_confidence_bands(
        materialize(nearest_distance_price_bins(spark, input_dir))
    )


def approx_distance_bin_edges(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate bin edges for distance to the nearest station and supermarket using a quantile sketch."""
    ctx = QueryContext(spark, input_dir)
    return amenity_reports.approx_distance_edges(
        ctx.read("flats"), ctx.read("amenities")
    )


def station_price_extremes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the top eight and bottom eight stations by the unit price of flats within 1 km."""
    return amenity_reports.station_league(
        _build_neighbourhoods(spark, input_dir, ["mrt"], WALKING_KM, ["name"])
    )


def park_price_extremes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the top eight and bottom eight parks by the unit price of flats within 1 km."""
    return amenity_reports.park_league(
        _build_neighbourhoods(spark, input_dir, ["park"], WALKING_KM, ["name"])
    )


def school_distance_price_line(spark: SparkSession, input_dir: str) -> DataFrame:
    """Fit a linear regression of unit price on distance over all flat-school pairs within 2 km."""
    return amenity_reports.school_line(
        _build_neighbourhoods(spark, input_dir, ["school"], NEIGHBOURHOOD_KM)
    )


def school_price_density(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count the pairs used by ``school_distance_price_line`` on a 100 by 100 grid of distance and unit price."""
    return amenity_reports.school_density(
        _build_neighbourhoods(spark, input_dir, ["school"], NEIGHBOURHOOD_KM)
    )


def school_price_bootstrap_band(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the 95% bootstrap confidence band for ``school_distance_price_line``, evaluated at 100 distances."""
    return amenity_reports.school_confidence_band(
        _build_neighbourhoods(spark, input_dir, ["school"], NEIGHBOURHOOD_KM)
    )


def price_by_school_category(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return box-plot statistics of unit price by type and by nature of the schools within 1 km."""
    return amenity_reports.school_category_boxes(
        _build_neighbourhoods(
            spark, input_dir, ["school"], WALKING_KM, SCHOOL_CATEGORIES
        )
    )


def price_by_school_programme(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return box-plot statistics of unit price near schools with and without each special programme."""
    neighbourhoods = _build_neighbourhoods(
        spark, input_dir, ["school"], NEIGHBOURHOOD_KM, SCHOOL_PROGRAMMES
    )
    return amenity_reports.school_programme_boxes(neighbourhoods)


def _read_flats(spark: SparkSession, input_dir: str) -> DataFrame:
    return QueryContext(spark, input_dir).read("flats")


def _read_flats_and_top_towns(
    spark: SparkSession, input_dir: str
) -> tuple[DataFrame, list[str]]:
    flats = _read_flats(spark, input_dir)
    return flats, market_reports.collect_top_town_names(flats)


def _build_neighbourhoods(
    spark: SparkSession,
    input_dir: str,
    kinds: list[str],
    radius_km: float,
    details: Sequence[str] = (),
) -> Neighbourhoods:
    ctx = QueryContext(spark, input_dir)
    return Neighbourhoods.measured(
        ctx.read("flats"), ctx.read("amenities"), kinds, radius_km, details
    )
