"""Report tables on how prices relate to nearby amenities.

Reports are built from ``Neighbourhoods``, which joins amenities to distinct locations rather than to sales.
This avoids shuffling the flat-amenity pairs, which are many times the size of the sales table.
"""

from collections.abc import Callable, Iterable, Sequence
from fractions import Fraction
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flatscope.functions.housing import unit_price
from flatscope.operators.columns import labelled, union_by_name
from flatscope.operators.joins import lookup_join
from flatscope.operators.quantiles import box_plot, exact_quantiles, value_counts
from flatscope.operators.regression import (
    bootstrap_band,
    fit_line,
    summary_bootstrap_band,
)
from flatscope.operators.sizing import repartition_small_input
from flatscope.operators.spatial import UniqueLocations, radius_join
from flatscope.operators.summaries import compute_density_grid, rank_top_and_bottom
from flatscope.plans import proximity
from flatscope.plans.market_reports import DENSITY_BINS, SKETCH_ACCURACY
from flatscope.plans.proximity import NEAREST_KINDS, NEIGHBOURHOOD_KM, WALKING_KM
from flatscope.schemas import COUNT_COLUMNS, LOCATION_COLUMNS, SCHOOL_DETAIL_COLUMNS
from flatscope.storage.scratch import materialize

DISTANCE_BINS = 9
RANKING_SIZE = 8
WALKING_COUNT_KINDS = ["mrt", "school", "park"]
SCHOOL_CATEGORIES = ["type_code", "nature_code"]
SCHOOL_PROGRAMMES = ["sap_ind", "autonomous_ind", "gifted_ind"]

_SITE_TOTAL_COLUMNS = ["n_rows", "priced", "price_total"]


class Neighbourhoods(NamedTuple):
    """The amenities near each site and the ``prices`` of its flats. The ``key`` columns identify a site.

    Each row of ``pairs`` represents ``weight`` amenities with the same kind, distance and details. It also has the
    site's sale count (``n_rows``) and the count (``priced``) and sum (``price_total``) of its prices per square metre.
    """

    key: list[str]
    pairs: DataFrame
    prices: DataFrame
    sizes: DataFrame | None = None

    @classmethod
    def measured(
        cls,
        flats: DataFrame,
        amenities: DataFrame,
        kinds: Iterable[str],
        radius_km: float,
        detail_columns: Sequence[str] = (),
    ) -> Self:
        """Build from a single radius join between distinct flat locations and the current amenities."""
        sites = UniqueLocations.of(
            flats,
            F.count(unit_price()).alias("priced"),
            F.sum(unit_price()).alias("price_total"),
        ).sizes
        pairs = radius_join(
            sites,
            proximity.group_amenities_by_location(amenities, kinds, *detail_columns),
            radius_km,
        )
        return cls(LOCATION_COLUMNS, pairs, proximity.unit_prices(flats), sites)

    @classmethod
    def for_all_reports(cls, flats: DataFrame, amenities: DataFrame) -> Self:
        """Call ``measured`` with every kind and column the reports need, and materialize the pairs for reuse."""
        near = cls.measured(
            flats,
            amenities,
            COUNT_COLUMNS,
            NEIGHBOURHOOD_KM,
            ["name", *SCHOOL_DETAIL_COLUMNS],
        )
        return near._replace(pairs=materialize(near.pairs))

    @classmethod
    def from_view(cls, view: DataFrame) -> Self:
        """Build from ``proximity.read_stored_price_view`` without recomputing distances. Each flat is its own site."""
        price = F.col("price_per_sqm")
        one = F.lit(1).cast("long")
        totals = {
            "weight": one,
            "n_rows": one,
            "priced": price.isNotNull().cast("long"),
            "price_total": price,
        }
        pairs = (
            view.where(F.col("amenity_id").isNotNull())
            .withColumns(totals)
            .drop("price_per_sqm")
        )
        return cls(
            ["flat_id"],
            pairs,
            proximity.filter_by_kinds(view, ["mrt"])
            .select("flat_id", price)
            .distinct(),
        )

    def within(
        self, kinds: Iterable[str], radius_km: float, inclusive: bool = True
    ) -> DataFrame:
        """Return the pairs of the given ``kinds`` within ``radius_km``."""
        distance = F.col("distance_km")
        return proximity.filter_by_kinds(self.pairs, kinds).where(
            distance <= radius_km if inclusive else distance < radius_km
        )

    def priced_flats_with(self, site_lookup: DataFrame, how: str) -> DataFrame:
        """Join flats with a non-null unit price to ``site_lookup`` on the site key."""
        priced_flats = repartition_small_input(
            self.prices.where(F.col("price_per_sqm").isNotNull()), "flat_id"
        )
        return lookup_join(priced_flats, site_lookup, self.key, how, sizes=self.sizes)


def count_boxes(near: Neighbourhoods) -> DataFrame:
    """Compute unit price box plots by the number of stations, schools and parks strictly within walking distance."""
    walkable = near.within(WALKING_COUNT_KINDS, WALKING_KM, inclusive=False)
    counts_by_kind = (
        near.priced_flats_with(
            proximity.count_pairs_by_kind(
                walkable, near.key, WALKING_COUNT_KINDS, F.col("weight")
            ),
            "left",
        )
        .fillna(0, WALKING_COUNT_KINDS)
        .unpivot("price_per_sqm", WALKING_COUNT_KINDS, "kind", "amenity_count")
    )
    keys = ["kind", "amenity_count"]
    return box_plot(value_counts(counts_by_kind, keys, "price_per_sqm"), keys)


def distance_bins(near: Neighbourhoods) -> DataFrame:
    """Compute the mean unit price in nine equal-frequency bins of distance to the nearest station or supermarket.

    Duplicate edges are dropped. Bins include their upper edge, and the first bin also includes its lower edge.
    """
    by_site = near.within(NEAREST_KINDS, NEIGHBOURHOOD_KM).groupBy(
        *near.key, *_SITE_TOTAL_COLUMNS, "kind"
    )
    nearest = materialize(
        by_site.agg(F.min("distance_km").alias("distance_km")).drop(*near.key)
    )
    probabilities = {
        f"edge_{k}": Fraction(k, DISTANCE_BINS) for k in range(DISTANCE_BINS + 1)
    }
    bins = materialize(
        exact_quantiles(
            value_counts(nearest, ["kind"], "distance_km", weight="n_rows"),
            ["kind"],
            probabilities,
        )
        .select("kind", F.array_distinct(F.array(*probabilities)).alias("edges"))
        .select("kind", "edges", F.posexplode("edges").alias("bin", "bin_high"))
        .where(F.col("bin") > 0)
        .select(
            "kind", "bin", F.get("edges", F.col("bin") - 1).alias("bin_low"), "bin_high"
        )
    )
    distance = F.col("distance_km")
    in_bin = (distance <= F.col("bin_high")) & (
        (distance > F.col("bin_low")) | (F.col("bin") == 1)
    )
    return (
        union_by_name([lookup_join(nearest, bins, ["kind"], "inner", in_bin), bins])
        .groupBy(*bins.columns)
        .agg(
            ((F.col("bin_low") + F.col("bin_high")) / 2).alias("distance_mid"),
            F.zeroifnull(F.sum("n_rows")).alias("n"),
            _pooled_mean(),
        )
    )


def distance_lines(bins: DataFrame) -> DataFrame:
    """Fit a regression line per kind to the mean prices from ``distance_bins``, weighting bins equally."""
    return _fit_per_kind(bins, fit_line)


def distance_confidence_bands(bins: DataFrame) -> DataFrame:
    """Compute the 95% bootstrap confidence band for each kind's line in ``distance_lines``."""
    return _fit_per_kind(bins, summary_bootstrap_band)


def approx_distance_edges(flats: DataFrame, amenities: DataFrame) -> DataFrame:
    """Approximate the edges of ``distance_bins`` in one pass. The first and last edges are exact."""
    inner_edges = F.percentile_approx(
        "distance_km",
        [k / DISTANCE_BINS for k in range(1, DISTANCE_BINS)],
        SKETCH_ACCURACY,
    )
    edges = F.concat(
        F.array(F.min("distance_km")), inner_edges, F.array(F.max("distance_km"))
    )
    return (
        proximity.nearest_by_flat(flats, amenities)
        .groupBy("kind")
        .agg(F.count("*").alias("n"), edges.alias("edges"))
        .select("kind", "n", F.posexplode("edges").alias("edge_no", "edge_km"))
        .select("kind", "edge_no", "n", "edge_km")
    )


def station_league(near: Neighbourhoods) -> DataFrame:
    """Rank the top and bottom stations by the mean unit price of flats strictly within walking distance."""
    return _rank_by_mean_price(near.within(["mrt"], WALKING_KM, inclusive=False))


def park_league(near: Neighbourhoods) -> DataFrame:
    """Rank the top and bottom parks by the mean unit price of flats within walking distance (inclusive)."""
    return _rank_by_mean_price(near.within(["park"], WALKING_KM))


def school_line(near: Neighbourhoods) -> DataFrame:
    """Regress unit price on distance over all flat-school pairs within the neighbourhood radius."""
    return fit_line(_school_scatter_points(near), "distance_km", "price_per_sqm")


def school_density(near: Neighbourhoods) -> DataFrame:
    """Compute a density grid of the points used to fit ``school_line``."""
    return compute_density_grid(
        _school_scatter_points(near), "distance_km", "price_per_sqm", DENSITY_BINS
    )


def school_confidence_band(near: Neighbourhoods) -> DataFrame:
    """Compute the 95% bootstrap confidence band for ``school_line`` by resampling pairs."""
    return bootstrap_band(
        _school_scatter_points(near),
        "distance_km",
        "price_per_sqm",
        ["flat_id", "amenity_id", "copy"],
    )


def school_category_boxes(near: Neighbourhoods) -> DataFrame:
    """Compute unit price box plots by type and by nature of each school strictly within walking distance."""
    return _school_boxplot_stats(
        near,
        ["attribute", "category"],
        dict.fromkeys(SCHOOL_CATEGORIES, _within_walking_distance()),
    )


def school_programme_boxes(near: Neighbourhoods) -> DataFrame:
    """Compute unit price box plots by nearby schools' programme flags, limiting ``autonomous_ind`` to walking distance."""
    distance_filters = dict.fromkeys(SCHOOL_PROGRAMMES, F.lit(True)) | {
        "autonomous_ind": _within_walking_distance()
    }
    return _school_boxplot_stats(near, ["programme", "flag"], distance_filters)


def _fit_per_kind(
    bins: DataFrame, fit: Callable[[DataFrame, str, str], DataFrame]
) -> DataFrame:
    bins_by_kind = {
        kind: proximity.filter_by_kinds(bins, [kind]) for kind in NEAREST_KINDS
    }
    return labelled(
        "kind",
        {
            kind: fit(df, "distance_mid", "mean_price_per_sqm")
            for kind, df in bins_by_kind.items()
        },
    )


def _within_walking_distance() -> Column:
    return F.col("distance_km") < WALKING_KM


def _pooled_mean() -> Column:
    return F.try_divide(F.sum("price_total"), F.sum("priced")).alias(
        "mean_price_per_sqm"
    )


def _rank_by_mean_price(pairs: DataFrame) -> DataFrame:
    mean_prices = (
        pairs.where(F.col("name").isNotNull() & (F.col("priced") > 0))
        .withColumns(
            {
                column: F.col(column) * F.col("weight")
                for column in ("priced", "price_total")
            }
        )
        .groupBy("name")
        .agg(F.sum("priced").alias("n"), _pooled_mean())
    )
    return rank_top_and_bottom(mean_prices, "mean_price_per_sqm", "name", RANKING_SIZE)


def _school_scatter_points(near: Neighbourhoods) -> DataFrame:
    copy_index = F.explode(F.sequence(F.lit(1), "weight")).alias("copy")
    schools = near.within(["school"], NEIGHBOURHOOD_KM).select(
        *near.key, "amenity_id", "distance_km", copy_index
    )
    return near.priced_flats_with(materialize(schools), "inner")


def _school_boxplot_stats(
    near: Neighbourhoods, keys: list[str], distance_filters: dict[str, Column]
) -> DataFrame:
    """Compute box plots, weighting each price by the school count under ``distance_filters`` to avoid duplicating rows."""
    schools_by_site = (
        near.within(["school"], NEIGHBOURHOOD_KM)
        .withColumns(
            {
                column: F.when(condition, F.col(column))
                for column, condition in distance_filters.items()
            }
        )
        .unpivot([*near.key, "weight"], list(distance_filters), *keys)
        .dropna(subset=keys)
        .groupBy(*near.key, *keys)
        .agg(F.sum("weight").alias("schools"))
    )
    prices = near.priced_flats_with(schools_by_site, "inner")
    return box_plot(value_counts(prices, keys, "price_per_sqm", weight="schools"), keys)
