"""Location features for valuation: geodesic proximity to six kinds of amenity and to the city centre."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flatscope.functions.geo import WGS84, Point, has_coordinates
from flatscope.functions.geodesic import geodesic_km
from flatscope.functions.housing import street_address
from flatscope.operators.columns import union_by_name
from flatscope.operators.nearest import find_nearest_by_kind, unpivot_kinds
from flatscope.operators.sizing import repartition_small_input
from flatscope.operators.spatial import UniqueLocations, distinct_locations, radius_join
from flatscope.plans.proximity import NEIGHBOURHOOD_KM
from flatscope.schemas import LOCATION_COLUMNS
from flatscope.sources.amenity_files import GENERIC_PARK_NAME
from flatscope.sources.geocoder import geocode

KINDS = ["school", "hawker", "park", "mall", "mrt", "supermarket"]
AMENITY_FEATURES = [
    name for kind in KINDS for name in (f"{kind}_dist", f"num_{kind}_2km")
]
CITY_CENTRE = Point(1.299308, 103.845285)

# Cutoff for the nearest-amenity search, and the default distance for a kind with no amenity in range.
SEARCH_LIMIT_KM = 100.0

FLAT_LAYER = "flat"

# The map draws requested flats as raised columns and stored blocks at ground level.
_REQUESTED_HEIGHT = 1.0
_STORED_HEIGHT = 0.000001


def geocode_requests(requests: DataFrame, hits: DataFrame) -> DataFrame:
    """Add coordinates and ``matched_address`` for each user-entered address; they are null if there is no match."""
    address_lookup = hits.select(
        "search_val", *LOCATION_COLUMNS, F.col("address").alias("matched_address")
    )
    return geocode(requests, F.col("address"), address_lookup)


def centre_distance() -> Column:
    """Return the distance to the city centre in km, or null if either coordinate is missing."""
    return geodesic_km(F.col("latitude"), F.col("longitude"), CITY_CENTRE)


def nearest_amenities(points: DataFrame, amenities: DataFrame) -> DataFrame:
    """Return the nearest amenity and the count within 2 km per geocoded point and kind, breaking ties by lowest id."""
    locations = UniqueLocations.of(points)
    by_location = _nearest_by_location(
        locations, amenities, identity=["amenity_id", "name"]
    )
    return unpivot_kinds(
        locations.hand_back(points, by_location, "inner"), KINDS
    ).select(
        *points.columns,
        "kind",
        "target.amenity_id",
        F.when(F.col("target").isNull(), "")
        .otherwise(F.col("target.name"))
        .alias("name"),
        _default_to_search_limit("distance_km").alias("distance_km"),
        F.col("n_within").alias("n_within_2km"),
    )


def with_proximity_features(points: DataFrame, amenities: DataFrame) -> DataFrame:
    """Add ``AMENITY_FEATURES`` and ``centre_dist``, computed once per location; they are null without coordinates."""
    feature_columns = (
        column
        for kind in KINDS
        for column in (
            _default_to_search_limit(f"{kind}.distance_km"),
            f"{kind}.n_within",
        )
    )
    locations = UniqueLocations.of(points)
    features = (
        _nearest_by_location(locations, amenities)
        .select(*LOCATION_COLUMNS, *feature_columns)
        .toDF(*LOCATION_COLUMNS, *AMENITY_FEATURES)
    )
    return locations.hand_back(
        points, features.withColumn("centre_dist", centre_distance())
    )


def nearby_amenities(points: DataFrame, amenities: DataFrame) -> DataFrame:
    """Join each point to every amenity within ``NEIGHBOURHOOD_KM``. The coordinates in the result are the amenity's."""
    name = F.when(F.col("kind") == "park", GENERIC_PARK_NAME).otherwise(F.col("name"))
    targets = amenities.select(
        "amenity_id",
        "kind",
        name.alias("name"),
        *LOCATION_COLUMNS,
        F.struct(*LOCATION_COLUMNS).alias("spot"),
    )
    passthrough_columns = [
        column for column in points.columns if column not in LOCATION_COLUMNS
    ]
    return radius_join(
        repartition_small_input(points), targets, NEIGHBOURHOOD_KM, WGS84
    ).select(
        *passthrough_columns, "amenity_id", "kind", "name", "spot.*", "distance_km"
    )


def build_map_points(
    flats: DataFrame, geocoded_requests: DataFrame, amenities: DataFrame
) -> DataFrame:
    """Build the map points by ``layer``: stored blocks, requested flats, and the amenities near any request."""
    layer = F.lit(FLAT_LAYER).alias("layer")
    blocks = (
        flats.where(has_coordinates())
        .select(layer, street_address().alias("name"), *LOCATION_COLUMNS)
        .distinct()
    )
    requested_flats = geocoded_requests.where(has_coordinates()).select(
        layer, F.col("matched_address").alias("name"), *LOCATION_COLUMNS
    )
    nearby = (
        nearby_amenities(distinct_locations(requested_flats), amenities)
        .drop("distance_km")
        .distinct()
    )
    return union_by_name(
        [
            blocks.withColumn("height", F.lit(_STORED_HEIGHT)),
            requested_flats.withColumn("height", F.lit(_REQUESTED_HEIGHT)),
            nearby.select(F.col("kind").alias("layer"), "name", *LOCATION_COLUMNS),
        ]
    )


def filter_layers(
    points: DataFrame, include: Iterable[str] | None = None, exclude: Iterable[str] = ()
) -> DataFrame:
    """Filter ``build_map_points`` output to the layers in ``include`` (all by default) that are not in ``exclude``."""
    layer = F.col("layer")
    if include is not None:
        points = points.where(layer.isin(list(include)))
    return points.where(~layer.isin(list(exclude)))


def _nearest_by_location(
    locations: UniqueLocations, amenities: DataFrame, identity: Sequence[str] = ()
) -> DataFrame:
    return find_nearest_by_kind(
        locations.located,
        amenities,
        KINDS,
        NEIGHBOURHOOD_KM,
        SEARCH_LIMIT_KM,
        WGS84,
        identity,
    )


def _default_to_search_limit(distance_column: str) -> Column:
    return F.coalesce(distance_column, F.lit(SEARCH_LIMIT_KM))
