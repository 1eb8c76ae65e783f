"""Find the amenities near each flat by great-circle distance.

Pairs, counts and nearest amenities are computed once per unique location and then joined back to the flats,
so a block with a million sales needs only one radius search.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flatscope.functions.geo import has_coordinates
from flatscope.functions.housing import unit_price
from flatscope.operators.bundles import bundle
from flatscope.operators.columns import labelled, union_by_name
from flatscope.operators.joins import lookup_join
from flatscope.operators.sizing import repartition_small_input
from flatscope.operators.spatial import UniqueLocations, radius_join
from flatscope.schemas import COUNT_COLUMNS, LOCATION_COLUMNS, SCHOOL_DETAIL_COLUMNS
from flatscope.storage.scratch import materialize
from flatscope.storage.warehouse import Warehouse

NEIGHBOURHOOD_KM = 2.0
WALKING_KM = 1.0
NEAREST_KINDS = ["mrt", "supermarket"]


def filter_by_kinds(df: DataFrame, kinds: Iterable[str]) -> DataFrame:
    """Keep rows whose ``kind`` is in ``kinds``."""
    return df.where(F.col("kind").isin(*kinds))


def group_amenities_by_location(
    amenities: DataFrame, kinds: Iterable[str], *attributes: str
) -> DataFrame:
    """Group amenities by kind, location and ``attributes``, returning the count (``weight``) and minimum ID."""
    return (
        filter_by_kinds(amenities, kinds)
        .where(has_coordinates())
        .groupBy("kind", *LOCATION_COLUMNS, *attributes)
        .agg(F.count("*").alias("weight"), F.min("amenity_id").alias("amenity_id"))
    )


def build_location_pairs(
    locations: UniqueLocations, amenities: DataFrame, *detail_columns: str
) -> DataFrame:
    """Pair locations with nearby amenities, adding ``kind``, ``amenity_id``, ``detail_columns`` and ``distance_km``."""
    targets = filter_by_kinds(amenities, COUNT_COLUMNS).select(
        "kind", "amenity_id", *detail_columns, *LOCATION_COLUMNS
    )
    return materialize(radius_join(locations.located, targets, NEIGHBOURHOOD_KM))


def with_amenity_counts(flats: DataFrame, amenities: DataFrame) -> DataFrame:
    """Add the number of stations, schools, parks and supermarkets within ``NEIGHBOURHOOD_KM``, defaulting to 0."""
    locations = UniqueLocations.of(flats)
    pairs = radius_join(
        locations.located,
        group_amenities_by_location(amenities, COUNT_COLUMNS),
        NEIGHBOURHOOD_KM,
    )
    counts = count_pairs_by_kind(
        pairs, LOCATION_COLUMNS, COUNT_COLUMNS, F.col("weight")
    ).withColumnsRenamed(COUNT_COLUMNS)
    return locations.hand_back(flats, counts).fillna(0, list(COUNT_COLUMNS.values()))


def count_pairs_by_kind(
    pairs: DataFrame,
    group_keys: Sequence[str],
    kinds: Iterable[str],
    weight: Column | int = 1,
) -> DataFrame:
    """Sum pair weights by ``group_keys`` into one column per kind, which is null if the kind has no pairs."""
    return pairs.groupBy(*group_keys).agg(
        *(F.sum(F.when(F.col("kind") == kind, weight)).alias(kind) for kind in kinds)
    )


def unpivot_amenity_counts(
    flats_with_counts: DataFrame, *extra_columns: str
) -> DataFrame:
    """Unpivot each flat's four counts into rows of ``flat_id``, ``extra_columns``, ``kind`` and ``count``."""
    renamed = flats_with_counts.withColumnsRenamed(
        {column: kind for kind, column in COUNT_COLUMNS.items()}
    )
    return renamed.unpivot(
        ["flat_id", *extra_columns], list(COUNT_COLUMNS), "kind", "count"
    )


def nearest_by_flat(flats: DataFrame, amenities: DataFrame) -> DataFrame:
    """Return a row for each flat's nearest station and supermarket within ``NEIGHBOURHOOD_KM``, with its unit price."""
    locations = UniqueLocations.of(flats)
    pairs = radius_join(
        locations.located,
        group_amenities_by_location(amenities, NEAREST_KINDS),
        NEIGHBOURHOOD_KM,
    )
    # Only the ID requires sorting the pairs. Keeping it a separate aggregate lets Spark prune it when unused.
    nearest = pairs.groupBy(*LOCATION_COLUMNS, "kind").agg(
        F.min_by("amenity_id", F.struct("distance_km", "amenity_id")).alias(
            "amenity_id"
        ),
        F.min("distance_km").alias("distance_km"),
    )
    return locations.hand_back(unit_prices(flats), nearest, "inner").select(
        "flat_id", "kind", "amenity_id", "distance_km", "price_per_sqm"
    )


def station_lists(flats: DataFrame, amenities: DataFrame) -> DataFrame:
    """Return each flat's station IDs and distances as parallel arrays, nearest first. The radius bounds their size."""
    locations = UniqueLocations.of(flats)
    stations = filter_by_kinds(amenities, ["mrt"]).select(
        "amenity_id", *LOCATION_COLUMNS
    )
    stations_by_location = (
        radius_join(locations.located, stations, NEIGHBOURHOOD_KM)
        .groupBy(*LOCATION_COLUMNS)
        .agg(
            F.sort_array(F.collect_list(F.struct("distance_km", "amenity_id"))).alias(
                "stations"
            )
        )
    )
    nearby_stations = F.coalesce("stations", F.array())
    return locations.hand_back(
        flats.select("flat_id", *LOCATION_COLUMNS), stations_by_location
    ).select(
        "flat_id",
        F.size(nearby_stations).cast("long").alias("n"),
        nearby_stations["amenity_id"].alias("station_ids"),
        nearby_stations["distance_km"].alias("distances_km"),
    )


def build_price_view(flats: DataFrame, amenities: DataFrame) -> DataFrame:
    """Join each flat's unit price to every nearby amenity, with one null-padded row per unmatched kind."""
    locations = UniqueLocations.of(flats)
    detail_columns = ["name", "type_code", "nature_code"]
    prices = unit_prices(flats)
    location_pairs = build_location_pairs(locations, amenities, *detail_columns)
    pairs = locations.hand_back(
        repartition_small_input(prices, "flat_id"), location_pairs, "inner"
    )
    counts = count_pairs_by_kind(
        location_pairs, LOCATION_COLUMNS, COUNT_COLUMNS
    ).withColumnsRenamed(COUNT_COLUMNS)
    unmatched = unpivot_amenity_counts(
        locations.hand_back(prices, counts), "price_per_sqm"
    ).where(F.col("count").isNull())
    return union_by_name([pairs, unmatched]).select(
        "flat_id", "kind", "amenity_id", *detail_columns, "distance_km", "price_per_sqm"
    )


def group_pairs_into_arrays(pairs: DataFrame) -> DataFrame:
    """Group pairs into arrays by kind. In a row, every ``flat_id`` pairs with every ``amenity_id`` at its distance."""
    groups_by_kind = {
        kind: bundle(
            filter_by_kinds(pairs, [kind]), "flat_id", "amenity_id", "distance_km"
        )
        for kind in COUNT_COLUMNS
    }
    return labelled("kind", groups_by_kind)


def read_stored_price_view(warehouse: Warehouse) -> DataFrame:
    """Like ``build_price_view``, but read from stored pairs, with current amenity details and ``stored_count``.

    Distances are not recomputed, so the view is consistent with the counts that the models train on. Flats
    and amenities are joined to groups of pairs, which are exploded only after the last shuffle.
    """
    detail_columns = ["name", *LOCATION_COLUMNS, *SCHOOL_DETAIL_COLUMNS]
    pair_groups = group_pairs_into_arrays(warehouse.pairs()).withColumn(
        "bundle_id", F.monotonically_increasing_id()
    )
    pair_groups = materialize(pair_groups, repetitive=True)
    group_amenities = pair_groups.select(
        "bundle_id", "kind", F.inline(F.arrays_zip("amenity_id", "distance_km"))
    )
    group_amenities = lookup_join(
        group_amenities,
        warehouse.amenities().select("kind", "amenity_id", *detail_columns),
        ["kind", "amenity_id"],
    )
    # Size estimates ignore array explosion, so without the merge hints Spark might broadcast far too much data.
    return (
        _flats_by_pair_group(warehouse.flats.read(), pair_groups)
        .join(group_amenities.drop("kind").hint("merge"), "bundle_id", "left")
        .select("amenity_id", "distance_km", *detail_columns, F.inline("flats"))
        .select(
            "flat_id",
            "kind",
            "amenity_id",
            "distance_km",
            *detail_columns,
            "stored_count",
            "price_per_sqm"
        )
    )


def unit_prices(flats: DataFrame) -> DataFrame:
    """Select ``flat_id``, coordinates and ``price_per_sqm`` for every flat."""
    return flats.select(
        "flat_id", *LOCATION_COLUMNS, unit_price().alias("price_per_sqm")
    )


def _flats_by_pair_group(flats: DataFrame, pair_groups: DataFrame) -> DataFrame:
    """Collect flats per ``bundle_id``. A flat with no pairs of a kind gets a negative ID that matches no pair group."""
    members = pair_groups.select(
        F.explode("flat_id").alias("flat_id"), "kind", "bundle_id"
    )
    group_id_lists = [
        F.collect_list(F.when(F.col("kind") == kind, F.col("bundle_id")))
        for kind in COUNT_COLUMNS
    ]
    group_ids_by_kind = F.map_from_arrays(
        F.lit(list(COUNT_COLUMNS)), F.array(*group_id_lists)
    )
    # Repartition before grouping: partially aggregated lists of one or two items would be larger than the raw rows.
    memberships = (
        members.repartition("flat_id")
        .groupBy("flat_id")
        .agg(group_ids_by_kind.alias("bundle_ids"))
    )
    flats_with_groups = flats.withColumn("price_per_sqm", unit_price()).join(
        memberships.hint("merge"), "flat_id", "left"
    )
    flat_struct = F.struct(
        "flat_id", "kind", F.col("count").alias("stored_count"), "price_per_sqm"
    )
    return (
        unpivot_amenity_counts(flats_with_groups, "price_per_sqm", "bundle_ids")
        .withColumn("bundle_id", F.explode_outer(F.col("bundle_ids")[F.col("kind")]))
        .withColumn(
            "bundle_id",
            F.coalesce(
                "bundle_id", -1 - F.shiftrightunsigned(F.xxhash64("flat_id"), 1)
            ),
        )
        .repartition("bundle_id")
        .groupBy("bundle_id")
        .agg(F.collect_list(flat_struct).alias("flats"))
    )
