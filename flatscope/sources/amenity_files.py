"""Parsers for downloaded amenity files: HTML listing pages, GeoJSON, feature JSON and coordinate CSV."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flatscope.functions.geo import has_coordinates
from flatscope.functions.markup import data_cells, parse_html_table
from flatscope.functions.parsing import finite_number, strip_whitespace, written_date
from flatscope.functions.projection import grid_to_degrees
from flatscope.operators.columns import pushdown_barrier
from flatscope.operators.sizing import repartition_small_input
from flatscope.schemas import LOCATION_COLUMNS
from flatscope.sources.documents import (
    field_at,
    field_by_name,
    parse_csv,
    parse_json,
    explode_documents,
)

UNNAMED_PARK = "Unnamed"
GENERIC_PARK_NAME = "Park"

# CSS class of the station table on a listing page, and the headers of the columns to extract.
_STATION_TABLE_CLASS = "sortable"
_STATION_HEADINGS = {
    "names": "English • Malay",
    "chinese": "Chinese",
    "opening": "Opening",
}

# Keep coordinates as a JSON string because points and polygons have different nesting depths.
_PARK_FEATURE_SCHEMA = "properties struct<Description string>, geometry struct<type string, coordinates string>"
_RESERVOIR_FEATURE_SCHEMA = (
    "attributes struct<HYDRO_NAME string>, centroid struct<x string, y string>"
)


def read_stations(files: DataFrame, as_of_date: date) -> DataFrame:
    """Return ``file_id``, ``row_no``, ``name`` and ``opening_date`` for stations opened on or before ``as_of_date``.

    Section rows, such as rail line names, are skipped: they span the whole table, so both name
    columns hold the same text. Rows with imprecise or invalid opening dates are dropped.
    """
    headers = F.get("grid", 1)
    column_indices = {
        key: (F.array_position(headers, header) - 1).cast("int")
        for key, header in _STATION_HEADINGS.items()
    }
    names, chinese, opening = (F.get("cells", key) for key in _STATION_HEADINGS)
    return (
        repartition_small_input(_filter_by_kind(files, "station_html"), "file_id")
        .select(
            "file_id",
            pushdown_barrier(
                parse_html_table(F.col("body"), _STATION_TABLE_CLASS)
            ).alias("grid"),
        )
        .withColumns(column_indices)
        .select("file_id", *column_indices, F.posexplode("grid").alias("line", "cells"))
        .where((F.col("line") >= 2) & names.isNotNull() & ~names.eqNullSafe(chinese))
        .select(
            "file_id",
            (F.col("line") - 1).alias("row_no"),
            strip_whitespace(F.substring_index(names, "•", 1)).alias("name"),
            written_date(
                strip_whitespace(F.regexp_replace(opening, r"\[[0-9]+\]", ""))
            ).alias("opening_date"),
        )
        .where(F.col("opening_date") <= as_of_date)
    )


def read_parks(files: DataFrame) -> DataFrame:
    """Return ``file_id``, ``position``, ``name`` and coordinates for each point feature.

    The name is the first cell of the description's HTML table, or ``UNNAMED_PARK`` if it has fewer than two cells.
    """
    name = F.when(F.size("cells") > 1, F.get("cells", 0)).otherwise(UNNAMED_PARK)
    return (
        _parse_park_features(files)
        .where("is_point")
        .withColumn("cells", data_cells(F.col("feature.properties.Description")))
        .select(
            "file_id",
            "position",
            pushdown_barrier(name).alias("name"),
            *LOCATION_COLUMNS,
        )
    )


def find_invalid_park_files(files: DataFrame) -> DataFrame:
    """Return feature counts for park files that cannot be parsed or contain features that are not valid points."""
    return (
        _parse_park_features(files)
        .groupBy("file_id", "is_readable")
        .agg(
            F.count("position").alias("n_features"),
            F.count_if(F.col("position").isNotNull() & ~F.col("is_point")).alias(
                "n_skipped"
            ),
        )
        .where(~F.col("is_readable") | (F.col("n_skipped") > 0))
    )


def read_reservoirs(files: DataFrame) -> DataFrame:
    """Return each feature's ``file_id``, ``position``, ``name`` and centroid in degrees, dropping incomplete rows."""
    latitude, longitude = grid_to_degrees(F.col("x"), F.col("y"))
    return (
        _parse_features(files, "reservoir_json", _RESERVOIR_FEATURE_SCHEMA)
        .select(
            "file_id",
            "position",
            F.col("feature.attributes.HYDRO_NAME").alias("name"),
            *(
                finite_number(F.col(f"feature.centroid.{axis}")).alias(axis)
                for axis in "xy"
            ),
        )
        .dropna()
        .select(
            "file_id",
            "position",
            "name",
            latitude.alias("latitude"),
            longitude.alias("longitude"),
        )
    )


def read_coordinate_files(files: DataFrame) -> DataFrame:
    """Return ``file_id``, ``kind``, ``name`` and coordinates for each row in the six kinds of CSV file.

    Fields are read by header name in station files and by position in all others. Park files have
    row numbers instead of names, so their rows use ``GENERIC_PARK_NAME``.
    """
    is_station = F.col("kind") == "mrt_csv"
    name, latitude, longitude = (
        F.when(is_station, field_by_name(header)).otherwise(field_at(position))
        for position, header in enumerate(
            ["STN_NAME", "Latitude", "Longitude"], start=1
        )
    )
    return (
        parse_csv(
            files.where(F.col("kind").endswith("_csv")).select(
                "file_id", "kind", "body"
            )
        )
        .select(
            "file_id",
            F.regexp_replace("kind", r"_csv\z", "").alias("kind"),
            F.when(F.col("kind") == "park_csv", GENERIC_PARK_NAME)
            .otherwise(name)
            .alias("name"),
            latitude.alias("latitude"),
            longitude.alias("longitude"),
        )
        .withColumns({axis: finite_number(F.col(axis)) for axis in LOCATION_COLUMNS})
    )


def _filter_by_kind(files: DataFrame, kind: str) -> DataFrame:
    return files.where(F.col("kind") == kind).select("file_id", "body")


def _parse_features(files: DataFrame, kind: str, feature_schema: str) -> DataFrame:
    """Return one row per feature. A file with no features yields one row with a null ``position``."""
    raw_features = explode_documents(
        _filter_by_kind(files, kind), _explode_raw_features
    )
    return raw_features.withColumn(
        "feature", pushdown_barrier(F.from_json("text", feature_schema))
    )


def _explode_raw_features(files: DataFrame) -> DataFrame:
    return (
        parse_json(files, "features array<string>")
        .select(
            "file_id",
            F.col("document.features").isNotNull().alias("is_readable"),
            "document.features",
        )
        .select(
            "file_id",
            "is_readable",
            F.posexplode_outer("features").alias("position", "text"),
        )
    )


def _parse_park_features(files: DataFrame) -> DataFrame:
    longitude, latitude = (
        finite_number(
            F.regexp_extract(
                "feature.geometry.coordinates", r"\A\[([^,]*+),([^,\]]*+)", group
            )
        )
        for group in (1, 2)
    )
    return (
        _parse_features(files, "park_geojson", _PARK_FEATURE_SCHEMA)
        .withColumns({"latitude": latitude, "longitude": longitude})
        .withColumn(
            "is_point",
            F.col("feature.geometry.type").eqNullSafe("Point") & has_coordinates(),
        )
    )
