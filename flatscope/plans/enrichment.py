"""Populate the warehouse's derived columns: real price, distance to the CBD and amenity counts.

Enrichment is incremental: only null values are computed, and only incomplete rows are read and rewritten.
Flat-amenity pairs are written before the counts that mark them as complete, so an interrupted run loses no data.
"""

import logging
from collections.abc import Callable, Iterable
from functools import partial, reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from flatscope.functions.geo import Point, haversine_km
from flatscope.functions.housing import real_price
from flatscope.operators.columns import union_by_name
from flatscope.operators.joins import lookup_join
from flatscope.operators.spatial import UniqueLocations
from flatscope.plans.proximity import (
    count_pairs_by_kind,
    filter_by_kinds,
    build_location_pairs,
)
from flatscope.schemas import COUNT_COLUMNS, LOCATION_COLUMNS
from flatscope.session import run_concurrently
from flatscope.storage.scratch import materialize
from flatscope.storage.table import Table
from flatscope.storage.warehouse import AMENITY_TABLES, Warehouse

log = logging.getLogger(__name__)

FillTransform = Callable[[DataFrame], DataFrame]

_PAIR_COLUMNS = ["kind", "flat_id", "amenity_id", "distance_km"]


class PairIntegrityError(ValueError):
    """Raised when stored pairs reference a missing amenity or have a null distance."""


def with_cpi(flats: DataFrame, index: DataFrame) -> DataFrame:
    """Add ``cpi`` and ``response_id`` for each sale's month. The broadcast index has at most 120,000 months."""
    monthly_cpi = F.broadcast(index.withColumnRenamed("month", "transaction_month"))
    return flats.join(monthly_cpi, "transaction_month", "left")


def with_real_price(flats: DataFrame, index: DataFrame) -> DataFrame:
    """Fill ``real_resale_price`` where CPI data is available, recording the release used in ``cpi_response_id``."""
    price = real_price(F.col("resale_price"), F.col("cpi"))
    fill_values = {
        "real_resale_price": price,
        "cpi_response_id": F.when(price.isNotNull(), F.col("response_id")),
    }
    return _fill_nulls(with_cpi(flats, index), fill_values).drop("cpi", "response_id")


def with_cbd_distance(flats: DataFrame, landmark: Point) -> DataFrame:
    """Fill ``distance_from_cbd`` where the flat and the landmark have coordinates."""
    landmark_coords = (F.lit(coordinate).cast("double") for coordinate in landmark)
    return _fill_nulls(
        flats,
        {
            "distance_from_cbd": haversine_km(
                F.col("latitude"), F.col("longitude"), *landmark_coords
            )
        },
    )


def with_stored_counts(
    flats: DataFrame, warehouse: Warehouse, kinds: Iterable[str] = COUNT_COLUMNS
) -> DataFrame:
    """Write pairs for flats with null amenity counts, then return the flats with those counts filled.

    One radius search per unique location covers all kinds. If an interrupted run already wrote a flat's pairs,
    those are counted instead, so pairs and counts stay consistent even if the amenities have since changed.
    """
    count_is_null = {kind: F.col(COUNT_COLUMNS[kind]).isNull() for kind in kinds}
    min_ids = flats.agg(
        *(
            F.min(F.when(is_null, F.col("flat_id")))
            for is_null in count_is_null.values()
        )
    ).first()
    pending = {
        kind: min_id
        for kind, min_id in zip(count_is_null, min_ids, strict=True)
        if min_id is not None
    }
    if not pending:
        return flats
    locations = UniqueLocations.of(
        flats.where(reduce(or_, (count_is_null[kind] for kind in pending)))
    )
    location_pairs = build_location_pairs(locations, warehouse.amenities(pending))

    # IDs increase with each load, so file statistics let the scan skip pairs from earlier loads.
    existing_pairs = warehouse.pairs(pending).where(
        F.col("flat_id") >= min(pending.values())
    )
    if not existing_pairs.isEmpty():
        with_counts = flats.join(
            count_pairs_by_kind(existing_pairs, ["flat_id"], pending), "flat_id", "left"
        )
        flats = materialize(
            _fill_nulls(
                with_counts, {COUNT_COLUMNS[kind]: F.col(kind) for kind in pending}
            ).drop(*pending)
        )

    is_missing = reduce(
        or_, ((F.col("kind") == kind) & count_is_null[kind] for kind in pending)
    )
    pairs = _build_flat_pairs(locations, flats, location_pairs, is_missing)
    append_tasks = [
        partial(_pair_table(warehouse, kind).append, filter_by_kinds(pairs, [kind]))
        for kind in pending
    ]
    run_concurrently(warehouse.spark, append_tasks)
    with_counts = _with_location_counts(locations, flats, location_pairs, pending)
    return _fill_nulls(
        with_counts, {COUNT_COLUMNS[kind]: F.zeroifnull(kind) for kind in pending}
    ).drop(*pending)


def with_derived_columns(
    flats: DataFrame, warehouse: Warehouse, index: DataFrame, landmark: Point
) -> DataFrame:
    """Write the flats' missing pairs and fill all their derived columns."""
    return with_cbd_distance(
        with_real_price(with_stored_counts(flats, warehouse), index), landmark
    )


def store_pairs(warehouse: Warehouse, kinds: Iterable[str] = COUNT_COLUMNS) -> None:
    """Write missing pairs without updating the counts (the first step of ``count_amenities``)."""
    with_stored_counts(warehouse.flats.read_open(), warehouse, kinds)


def refresh_pairs(warehouse: Warehouse) -> None:
    """Recompute every flat's pairs and counts from the current amenities.

    Only stale tables are rewritten, so the refresh is idempotent and an interrupted run is safe to retry.
    """

    def refresh_flats(flats: DataFrame) -> DataFrame | None:
        locations = UniqueLocations.of(flats, F.max("flat_id").alias("last_id"))
        max_flat_id = locations.sizes.agg(F.max("last_id")).first()[0]
        if max_flat_id is None:
            return None
        location_pairs = build_location_pairs(locations, warehouse.amenities())
        pairs = _build_flat_pairs(locations, flats, location_pairs)
        # Pairs above the max ID belong to sales that a stream is appending concurrently.
        is_newer = F.col("flat_id") > max_flat_id

        def rewrite_pairs(kind: str) -> None:
            _pair_table(warehouse, kind).update(
                lambda stored: union_by_name(
                    [filter_by_kinds(pairs, [kind]), stored.where(is_newer)]
                )
            )

        stale_kinds = {
            checksum.kind
            for checksum in _compute_checksums(pairs)
            ^ _compute_checksums(warehouse.pairs().where(~is_newer))
        }
        run_concurrently(
            warehouse.spark, [partial(rewrite_pairs, kind) for kind in stale_kinds]
        )
        with_counts = _with_location_counts(
            locations, flats, location_pairs, COUNT_COLUMNS
        )
        counts = {column: F.zeroifnull(kind) for kind, column in COUNT_COLUMNS.items()}
        has_changed = reduce(
            or_, (~count.eqNullSafe(F.col(column)) for column, count in counts.items())
        )
        return (
            None
            if with_counts.where(has_changed).isEmpty()
            else with_counts.withColumns(counts)
        )

    warehouse.flats.rewrite(refresh_flats)


def update_flats(warehouse: Warehouse, transform: FillTransform) -> None:
    """Apply ``transform`` to the warehouse's open (incomplete) rows. Log and return if the table does not exist."""
    if not warehouse.flats.exists():
        log.info("The warehouse holds no sales yet.")
        return
    warehouse.flats.update(transform)


def count_amenities(warehouse: Warehouse, kinds: Iterable[str] = COUNT_COLUMNS) -> None:
    """Write the missing pairs, then the missing counts, for the given amenity kinds."""
    update_flats(
        warehouse, partial(with_stored_counts, warehouse=warehouse, kinds=kinds)
    )


def enrich_warehouse(warehouse: Warehouse, index: DataFrame, landmark: Point) -> None:
    """Write all missing pairs, then fill every derived column in a single rewrite of the open rows."""
    update_flats(
        warehouse,
        partial(
            with_derived_columns, warehouse=warehouse, index=index, landmark=landmark
        ),
    )


def check_pairs(warehouse: Warehouse) -> None:
    """Raise ``PairIntegrityError`` if any stored pair references a missing amenity or has a null distance."""
    join_keys = ["kind", "amenity_id"]
    referenced = (
        warehouse.pairs()
        .groupBy(*join_keys)
        .agg(F.every(F.col("distance_km").isNotNull()).alias("has_distances"))
    )
    existing = warehouse.amenities().select(*join_keys, F.lit(True).alias("exists"))
    invalid_count = (
        referenced.join(existing, join_keys, "left")
        .where(F.col("exists").isNull() | ~F.col("has_distances"))
        .count()
    )
    if invalid_count:
        raise PairIntegrityError(
            f"The pairs of {invalid_count} amenities lack their amenity or a distance."
        )


def _build_flat_pairs(
    locations: UniqueLocations,
    flats: DataFrame,
    location_pairs: DataFrame,
    condition: Column | None = None,
) -> DataFrame:
    """Build flat-amenity pairs, clustered by location and then flat for the best compression and array grouping."""
    pairs = lookup_join(
        flats,
        location_pairs,
        LOCATION_COLUMNS,
        "inner",
        condition,
        locations.sizes,
        key_by_key=True,
    )
    return materialize(pairs.select(*_PAIR_COLUMNS), repetitive=True)


def _with_location_counts(
    locations: UniqueLocations,
    flats: DataFrame,
    location_pairs: DataFrame,
    kinds: Iterable[str],
) -> DataFrame:
    """Add a count per kind. Rows are clustered by location so that output files and later shuffles compress well."""
    return lookup_join(
        flats,
        count_pairs_by_kind(location_pairs, LOCATION_COLUMNS, kinds),
        LOCATION_COLUMNS,
        sizes=locations.sizes,
        key_by_key=True,
    )


def _pair_table(warehouse: Warehouse, kind: str) -> Table:
    return warehouse.table(AMENITY_TABLES[kind].pairs)


def _compute_checksums(pairs: DataFrame) -> set[Row]:
    """Return a row count and checksum per kind, to compare two sets of pairs without shuffling either."""
    return set(
        pairs.groupBy("kind")
        .agg(F.count("*"), F.bit_xor(F.xxhash64(*_PAIR_COLUMNS)))
        .collect()
    )


def _fill_nulls(df: DataFrame, fill_values: dict[str, Column]) -> DataFrame:
    """Fill nulls in the given columns, adding any column that does not exist."""
    coalesced = {
        name: F.coalesce(name, fill_values[name])
        for name in df.columns
        if name in fill_values
    }
    return df.withColumns(fill_values | coalesced)
