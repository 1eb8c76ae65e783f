"""Load jobs for the five amenity sources.

The same job handles initial and incremental loads. Stations, parks and reservoirs are append-only;
schools and supermarkets are upserted. Rows keep their staging id in the warehouse, and loads
are idempotent.
"""

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flatscope.functions.geo import has_coordinates
from flatscope.functions.housing import trailing_postal_code
from flatscope.operators.columns import union_by_name
from flatscope.operators.joins import lookup_join
from flatscope.operators.merge import (
    first_per_new_key,
    get_latest_listings,
    merge_listings,
    with_unused_ids,
)
from flatscope.schemas import (
    LOCATION_COLUMNS,
    SCHOOL_MUTABLE_COLUMNS,
    SCHOOL_IMMUTABLE_COLUMNS,
)
from flatscope.session import run_concurrently
from flatscope.sources import amenity_files
from flatscope.sources.geocoder import geocode, get_hits_for_rows
from flatscope.sources.inputs import Inputs
from flatscope.storage.scratch import materialize
from flatscope.storage.table import Table
from flatscope.storage.warehouse import Warehouse


def load_all(inputs: Inputs, warehouse: Warehouse, run_date: date) -> None:
    """Load all five sources concurrently."""
    sources = ["amenity_files", "school_rows", "supermarket_rows", "geocoder_responses"]
    files, schools, supermarkets, responses = map(inputs.read_checked, sources)
    loads = [
        partial(load_schools, warehouse, schools, responses),
        partial(load_supermarkets, warehouse, supermarkets, responses),
        partial(load_stations, warehouse, files, responses, run_date),
        partial(load_parks, warehouse, files),
        partial(load_reservoirs, warehouse, files),
    ]
    run_concurrently(inputs.spark, loads)


def load_stations(
    warehouse: Warehouse, files: DataFrame, responses: DataFrame, run_date: date
) -> None:
    """Append newly opened stations. Those without coordinates are kept and also listed in ``unlocated_stations``."""
    staging = warehouse.table("stg_mrts")
    stations = warehouse.table("int_mrts")
    _stage_new_names(
        staging, amenity_files.read_stations(files, run_date), ["file_id", "row_no"]
    )
    stations.append(
        _with_location(_get_unloaded_rows(stations, staging), "name", responses)
    )
    warehouse.table("unlocated_stations").update(
        lambda _: stations.read().where(~has_coordinates())
    )


def load_parks(warehouse: Warehouse, files: DataFrame) -> None:
    """Append newly listed parks and record parse failures in the ``park_file_problems`` table."""
    staging = warehouse.table("stg_parks")
    parks = warehouse.table("int_parks")
    run_concurrently(
        warehouse.spark,
        [
            partial(
                _stage_new_names,
                staging,
                amenity_files.read_parks(files),
                ["file_id", "position"],
            ),
            partial(
                warehouse.table("park_file_problems").update,
                lambda _: amenity_files.find_invalid_park_files(files),
            ),
        ],
    )
    parks.append(_get_unloaded_rows(parks, staging))


def load_reservoirs(warehouse: Warehouse, files: DataFrame) -> None:
    """Append newly listed reservoirs to staging; no analysis uses them yet."""
    _stage_new_names(
        warehouse.table("stg_reservoirs"),
        amenity_files.read_reservoirs(files),
        ["file_id", "position"],
    )


def filter_primary_schools(rows: DataFrame) -> DataFrame:
    """Filter the school directory to primary schools and rename ``school_name`` to ``name``."""
    return rows.where(F.col("mainlevel_code") == "PRIMARY").withColumnRenamed(
        "school_name", "name"
    )


def stage_schools(warehouse: Warehouse, rows: DataFrame) -> DataFrame:
    """Upsert primary schools from directory downloads by name and return the matching staged rows."""
    staging = warehouse.table("stg_pri_schools")
    return _stage_listings(
        staging,
        filter_primary_schools(rows),
        "name",
        SCHOOL_IMMUTABLE_COLUMNS,
        SCHOOL_MUTABLE_COLUMNS,
    )


def load_schools(
    warehouse: Warehouse, rows: DataFrame, responses: DataFrame
) -> DataFrame:
    """Upsert schools and geocode them by postal code. Returns the merged table with each row's ``action``."""
    return _upsert_geocoded(
        warehouse.table("int_pri_schools"), stage_schools(warehouse, rows), responses
    )


def load_supermarkets(
    warehouse: Warehouse, rows: DataFrame, responses: DataFrame
) -> DataFrame:
    """Upsert supermarkets by address and geocode them. Returns the merged table with each row's ``action``."""
    licences = rows.withColumnRenamed("business_name", "name")
    staged = _stage_listings(
        warehouse.table("stg_supermarkets"), licences, "premise_address", [], ["name"]
    )
    staged = staged.withColumn(
        "postal_code", trailing_postal_code(F.col("premise_address"))
    )
    return _upsert_geocoded(warehouse.table("int_supermarkets"), staged, responses)


def _with_location(
    rows: DataFrame, search_column: str, responses: DataFrame
) -> DataFrame:
    hits = get_hits_for_rows(rows, F.col(search_column), responses)
    return geocode(
        rows, F.col(search_column), hits.select("search_val", *LOCATION_COLUMNS)
    )


def _stage_new_names(staging: Table, rows: DataFrame, order: Sequence[str]) -> None:
    staged = staging.read()
    new_rows = first_per_new_key(rows, staged, ["name"], order)
    staging.append(with_unused_ids(new_rows, staged, "amenity_id", ["name"]))


def _get_unloaded_rows(target: Table, staging: Table) -> DataFrame:
    return staging.read().join(target.read(), "amenity_id", "left_anti")


def _stage_listings(
    staging: Table,
    rows: DataFrame,
    key: str,
    immutable_columns: Sequence[str],
    mutable_columns: Sequence[str],
) -> DataFrame:
    listings = materialize(
        get_latest_listings(rows, key, immutable_columns, mutable_columns)
    )
    staging.update(
        lambda staged: merge_listings(
            staged, listings, key, immutable_columns, mutable_columns, "amenity_id"
        )
    )
    return lookup_join(staging.read(), listings.select(key), [key], "left_semi")


def _upsert_geocoded(
    target: Table, staged: DataFrame, responses: DataFrame
) -> DataFrame:
    """Upsert the staged rows whose postal code can be geocoded. Existing rows are never deleted."""
    geocoded = _with_location(materialize(staged), "postal_code", responses).where(
        has_coordinates()
    )
    row, old, new = F.struct(*target.schema.names), F.max("old"), F.max("new")
    action = (
        F.when(new.isNull(), "kept").when(old.isNull(), "inserted").otherwise("updated")
    )
    merged = None

    def merge(existing: DataFrame) -> DataFrame:
        nonlocal merged
        versions = union_by_name(
            [
                existing.select("amenity_id", row.alias("old")),
                geocoded.select("amenity_id", row.alias("new")),
            ]
        )
        latest = versions.groupBy("amenity_id").agg(
            F.coalesce(new, old).alias("row"), action.alias("action")
        )
        merged = materialize(latest.select("row.*", "action"))
        return merged

    target.update(merge)
    return merged
