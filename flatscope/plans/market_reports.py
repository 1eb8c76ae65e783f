"""Sales report tables by month, town, flat type, lease, block and distance to the central business district (CBD)."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flatscope.functions.geo import has_coordinates
from flatscope.functions.housing import lease_year, remaining_lease_years, unit_price
from flatscope.operators.columns import pushdown_barrier
from flatscope.operators.joins import lookup_join
from flatscope.operators.quantiles import (
    QUARTILES,
    box_fences,
    box_plot,
    exact_quantiles,
    value_counts,
)
from flatscope.operators.regression import bootstrap_band, fit_line
from flatscope.operators.summaries import compute_density_grid, compute_histogram
from flatscope.schemas import LOCATION_COLUMNS
from flatscope.storage.scratch import materialize

TOP_TOWNS = 10
HISTOGRAM_BINS = 50
DENSITY_BINS = 100

# Accuracy for percentile_approx: the relative rank error is at most 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 2000

# The sale columns required by the price report.
REPORTED_COLUMNS = [
    *[
        "flat_id",
        "transaction_month",
        "town",
        "flat_type",
        "floor_area_sqm",
        "lease_commence_date",
        "remaining_lease",
    ],
    *["resale_price", "real_resale_price", "distance_from_cbd", *LOCATION_COLUMNS],
]


def monthly_trend(flats: DataFrame) -> DataFrame:
    """Compute the sales count and mean nominal and real price per month."""
    return (
        flats.where(F.col("transaction_month").isNotNull())
        .groupBy("transaction_month")
        .agg(
            F.count("*").alias("n"),
            F.avg("resale_price").alias("mean_price"),
            F.avg("real_resale_price").alias("mean_real_price"),
        )
    )


def area_histogram(flats: DataFrame) -> DataFrame:
    """Compute a histogram of floor areas."""
    return compute_histogram(flats, "floor_area_sqm", HISTOGRAM_BINS)


def cbd_histogram(flats: DataFrame) -> DataFrame:
    """Compute a histogram of distances to the CBD."""
    return compute_histogram(flats, "distance_from_cbd", HISTOGRAM_BINS)


def cbd_line(flats: DataFrame) -> DataFrame:
    """Fit a least-squares line of unit price against distance to the CBD."""
    return fit_line(_cbd_scatter_points(flats), "distance_km", "price_per_sqm")


def cbd_density(flats: DataFrame) -> DataFrame:
    """Compute a 2D histogram of unit price against distance to the CBD."""
    return compute_density_grid(
        _cbd_scatter_points(flats), "distance_km", "price_per_sqm", DENSITY_BINS
    )


def cbd_confidence_band(flats: DataFrame) -> DataFrame:
    """Compute the 95% bootstrap confidence band for ``cbd_line``."""
    return bootstrap_band(
        _cbd_scatter_points(flats), "distance_km", "price_per_sqm", identity=["flat_id"]
    )


def busiest_towns(flats: DataFrame) -> DataFrame:
    """Return the ten towns with the most sales, breaking ties by name."""
    sale_counts = (
        flats.where(F.col("town").isNotNull())
        .groupBy("town")
        .agg(F.count("*").alias("n"))
    )
    return sale_counts.orderBy(F.desc("n"), "town").limit(TOP_TOWNS)


def collect_top_town_names(flats: DataFrame) -> list[str]:
    """Collect the names from ``busiest_towns``. Unlike a join, a list filter is pushed down to the scan."""
    return [row.town for row in busiest_towns(flats).collect()]


def town_boxes(flats: DataFrame, towns: list[str]) -> DataFrame:
    """Compute box-plot statistics of the unit price for each of the given towns."""
    return box_plot(
        value_counts(flats.where(F.col("town").isin(towns)), ["town"], unit_price()),
        ["town"],
    )


def town_outliers(flats: DataFrame, towns: list[str]) -> DataFrame:
    """Return the sales that ``town_boxes`` counts as outliers, with ``side`` set to "low" or "high"."""
    prices = flats.where(F.col("town").isin(towns)).select(
        "flat_id", "town", unit_price().alias("price_per_sqm")
    )
    fences = box_fences(value_counts(prices, ["town"], "price_per_sqm"), ["town"])
    price = F.col("price_per_sqm")
    side = F.when(price < F.col("fence_low"), "low").when(
        price > F.col("fence_high"), "high"
    )
    return lookup_join(prices, fences, ["town"], "inner", side.isNotNull()).select(
        *prices.columns, side.alias("side")
    )


def approx_town_quartiles(flats: DataFrame) -> DataFrame:
    """Compute approximate unit price quartiles per town in a single pass, using a bounded-size sketch."""
    price = F.col("price_per_sqm")
    quartiles = F.percentile_approx(
        price, [float(fraction) for fraction in QUARTILES.values()], SKETCH_ACCURACY
    )
    return (
        flats.select("town", unit_price().alias("price_per_sqm"))
        .dropna()
        .groupBy("town")
        .agg(
            F.count("*").alias("n"),
            F.min(price).alias("lowest"),
            *(quartiles[i].alias(name) for i, name in enumerate(QUARTILES)),
            F.max(price).alias("highest"),
        )
    )


def town_type_prices(flats: DataFrame, towns: list[str]) -> DataFrame:
    """Compute mean unit prices for the cross product of a short list of towns and the flat types sold in any of them."""
    sales = flats.where(F.col("town").isin(towns) & F.col("flat_type").isNotNull())
    price_stats = sales.groupBy("town", "flat_type").agg(*_unit_price_aggregates())
    # Each flat type has at most one row per town, so its statistics fit in a lookup map keyed by town.
    stats_by_type = price_stats.groupBy("flat_type").agg(
        F.map_from_entries(
            F.collect_list(F.struct("town", F.struct("n", "mean_price_per_sqm")))
        ).alias("cells")
    )
    stats = F.try_element_at("cells", "town")
    return stats_by_type.withColumn(
        "town", F.explode(F.lit(towns).cast("array<string>"))
    ).select(
        "town",
        "flat_type",
        F.zeroifnull(stats["n"]).alias("n"),
        stats["mean_price_per_sqm"].alias("mean_price_per_sqm"),
    )


def lease_start_prices(flats: DataFrame) -> DataFrame:
    """Compute the mean unit price by lease start year."""
    return (
        flats.groupBy(lease_year().alias("lease_year"))
        .agg(*_unit_price_aggregates())
        .dropna(subset="lease_year")
    )


def remaining_lease_prices(flats: DataFrame) -> DataFrame:
    """Compute the mean unit price by remaining lease, rounded to months so stated and imputed values group together."""
    months = F.round(remaining_lease_years() * 12).try_cast("long")
    return (
        flats.withColumn("remaining_months", pushdown_barrier(months))
        .dropna(subset="remaining_months")
        .groupBy("remaining_months")
        .agg(
            (F.col("remaining_months") / 12).alias("remaining_years"),
            *_unit_price_aggregates(),
        )
    )


def block_medians(flats: DataFrame) -> DataFrame:
    """Compute each block's yearly median real price, with map coordinates and the price min-max scaled per year."""
    group_keys = ["sale_year", "block", "street_name"]
    sales = flats.withColumn("sale_year", F.year("transaction_month")).dropna(
        subset=[*group_keys, "real_resale_price"]
    )
    medians = exact_quantiles(
        value_counts(sales, group_keys, "real_resale_price"),
        group_keys,
        {"median_real_price": Fraction(1, 2)},
    )
    first_coords = (
        F.min_by(column, "flat_id").alias(column) for column in LOCATION_COLUMNS
    )
    locations = sales.where(has_coordinates()).groupBy(*group_keys).agg(*first_coords)
    blocks = materialize(medians.join(locations, group_keys, "left"))

    median = F.col("median_real_price")
    yearly_ranges = blocks.groupBy("sale_year").agg(
        F.min(median).alias("cheapest"), F.max(median).alias("dearest")
    )
    norm_price = F.coalesce(
        F.try_divide(median - F.col("cheapest"), F.col("dearest") - F.col("cheapest")),
        F.lit(1.0),
    )
    # Safe to broadcast: a real price requires a CPI month, so there are fewer than 10,000 years.
    return blocks.join(F.broadcast(yearly_ranges), "sale_year").select(
        *blocks.columns, norm_price.alias("norm_price")
    )


def _unit_price_aggregates() -> list[Column]:
    return [
        F.count(unit_price()).alias("n"),
        F.avg(unit_price()).alias("mean_price_per_sqm"),
    ]


def _cbd_scatter_points(flats: DataFrame) -> DataFrame:
    return flats.select(
        "flat_id",
        F.col("distance_from_cbd").alias("distance_km"),
        unit_price().alias("price_per_sqm"),
    )
