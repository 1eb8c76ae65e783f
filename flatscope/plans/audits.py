"""Data quality audits: integrity constraint checks and reconciliation of sales missed by loads."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flatscope.functions.geo import has_coordinates
from flatscope.functions.housing import street_address
from flatscope.functions.parsing import format_month
from flatscope.operators.columns import labelled, union_by_name
from flatscope.operators.joins import lookup_join
from flatscope.operators.spatial import distinct_locations, radius_join
from flatscope.plans.amenity_loads import filter_primary_schools
from flatscope.plans.proximity import (
    NEIGHBOURHOOD_KM,
    filter_by_kinds,
    group_pairs_into_arrays,
)
from flatscope.plans.sale_loads import get_valid_sales, classify_arrival_timing
from flatscope.schemas import COUNT_COLUMNS, LOCATION_COLUMNS, SALE_KEY
from flatscope.sources.geocoder import geocode
from flatscope.storage.scratch import materialize


def count_missing_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count nulls in a single scan, returning ``column_name``, ``n_rows`` and ``n_missing`` for each column."""
    totals = df.agg(
        F.count("*").alias("n_rows"),
        *(F.count_if(F.isnull(column)).alias(column) for column in columns),
    )
    null_counts = totals.unpivot("n_rows", list(columns), "column_name", "n_missing")
    return null_counts.select("column_name", "n_rows", "n_missing")


def summarise_duplicate_keys(df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Return a one-row summary of duplicates on ``key_columns``. Rows with a null in any key column are ignored."""
    key_counts = df.select(*key_columns).dropna().groupBy(*key_columns).count()
    return key_counts.agg(
        F.zeroifnull(F.sum("count")).alias("n_rows"),
        F.count("*").alias("n_keys"),
        F.count_if(F.col("count") > 1).alias("repeated_keys"),
        F.zeroifnull(F.max("count")).alias("max_copies"),
    )


def with_natural_key(amenities: DataFrame) -> DataFrame:
    """Filter to the kinds in ``COUNT_COLUMNS`` and add ``natural_key``: the address for supermarkets, else the name."""
    natural_key = F.when(
        F.col("kind") == "supermarket", F.col("premise_address")
    ).otherwise(F.col("name"))
    return filter_by_kinds(amenities, COUNT_COLUMNS).withColumn(
        "natural_key", natural_key
    )


def find_orphaned_amenities(
    flats: DataFrame,
    amenities: DataFrame,
    school_rows: DataFrame,
    supermarket_rows: DataFrame,
) -> DataFrame:
    """Return schools and supermarkets missing from all source downloads, with the number of flats paired with each."""
    source_keys = union_by_name(
        [
            filter_primary_schools(school_rows).selectExpr(
                "'school' AS kind", "name AS natural_key"
            ),
            supermarket_rows.selectExpr(
                "'supermarket' AS kind", "premise_address AS natural_key"
            ),
        ]
    )
    stored = with_natural_key(filter_by_kinds(amenities, ["school", "supermarket"]))
    orphans = materialize(
        lookup_join(
            stored,
            source_keys.distinct().withColumn("is_listed", F.lit(True)),
            ["kind", "natural_key"],
        )
        .where(F.col("is_listed").isNull())
        .select("amenity_id", "kind", "name", *LOCATION_COLUMNS)
    )
    flats_per_location = (
        flats.where(has_coordinates()).groupBy(*LOCATION_COLUMNS).count()
    )
    nearby_flat_counts = (
        radius_join(distinct_locations(orphans), flats_per_location, NEIGHBOURHOOD_KM)
        .groupBy(*LOCATION_COLUMNS)
        .agg(F.sum("count").alias("orphan_pairs"))
    )
    return lookup_join(orphans, nearby_flat_counts, LOCATION_COLUMNS, "inner").drop(
        *LOCATION_COLUMNS
    )


def diff_pairs(
    old_flats: DataFrame,
    old_pairs: DataFrame,
    new_flats: DataFrame,
    new_pairs: DataFrame,
) -> DataFrame:
    """Diff two warehouse snapshots per flat and kind: both counts, pairs added and removed, and the new nearest distance.

    Flats in the same set of groups have identical pairs, so each set is compared only once.
    """
    groups = _pairs_by_group(old_pairs, new_pairs)
    flat_dfs = [groups.select(F.explode("flat_ids").alias("flat_id"), "group_id")]
    count_aggs = []
    for state, flats in (("before", old_flats), ("after", new_flats)):
        renames = {column: f"{kind}_{state}" for kind, column in COUNT_COLUMNS.items()}
        flat_dfs.append(flats.select("flat_id", *renames).withColumnsRenamed(renames))
        count_aggs += [F.max(name).alias(name) for name in renames.values()]
    group_ids = F.sort_array(F.collect_set("group_id")).alias("groups")
    by_flat = materialize(
        union_by_name(flat_dfs)
        .repartition("flat_id")
        .groupBy("flat_id")
        .agg(group_ids, *count_aggs)
    )

    group_sets = by_flat.where(F.size("groups") > 1).select("groups").distinct()
    memberships = materialize(group_sets.withColumn("group_id", F.explode("groups")))
    merged_lists = (
        lookup_join(groups, memberships, ["group_id"], "inner")
        .groupBy("groups")
        .agg(F.flatten(F.collect_list("lists")).alias("lists"))
    )
    amenity_lists = union_by_name(
        [groups.select(F.array("group_id").alias("groups"), "lists"), merged_lists]
    )
    changes = amenity_lists.select(
        "groups", *(_diff_amenity_lists(kind).alias(kind) for kind in COUNT_COLUMNS)
    )
    kind_structs = [
        F.struct(
            F.lit(kind).alias("kind"),
            *(
                F.col(f"{kind}_{state}").alias(f"count_{state}")
                for state in ("before", "after")
            ),
            *(
                F.zeroifnull(F.col(kind)[name]).cast("long").alias(name)
                for name in ("n_added", "n_removed")
            ),
            F.col(kind)["nearest_km"].alias("nearest_km"),
        )
        for kind in COUNT_COLUMNS
    ]
    flat_changes = lookup_join(by_flat, changes, ["groups"], key_by_key=True)
    return flat_changes.select("flat_id", F.inline(F.array(*kind_structs)))


def count_missed_sales(live_dataset_rows: DataFrame, flats: DataFrame) -> DataFrame:
    """Count landed sales per month that are already stored, are within the daily load window, or need a backfill.

    Landed and stored keys are unioned and aggregated rather than joined, so each side is shuffled only once.
    """
    landed = get_valid_sales(
        live_dataset_rows.withColumn(
            "in_time", classify_arrival_timing() == "in_window"
        )
    )
    stored = flats.withColumns(
        {
            "transaction_month": format_month(F.col("transaction_month")),
            "stored": F.lit(True),
        }
    )
    sales = (
        union_by_name(
            [landed.select(*SALE_KEY, "in_time"), stored.select(*SALE_KEY, "stored")]
        )
        .groupBy(*SALE_KEY)
        .agg(
            F.some("in_time").alias("in_time"), (F.count("stored") > 0).alias("stored")
        )
        .where(F.col("in_time").isNotNull())
    )
    return sales.groupBy(F.col("transaction_month").alias("month")).agg(
        F.count("*").alias("n_sales"),
        F.count_if("stored").alias("n_stored"),
        F.count_if(~F.col("stored") & F.col("in_time")).alias("n_in_time"),
        F.count_if(~F.col("stored") & ~F.col("in_time")).alias("n_missed"),
    )


def geocoder_miss_rate(raw_sales: DataFrame, hits: DataFrame) -> DataFrame:
    """Return one row with the count and percentage of distinct landed sales that have no geocoded latitude."""
    totals = _geocoded_addresses(raw_sales, hits).agg(
        F.zeroifnull(F.sum("n")).alias("n"),
        F.zeroifnull(F.sum(F.when(F.col("latitude").isNull(), F.col("n")))).alias(
            "n_unmatched"
        ),
    )
    return totals.withColumn(
        "percent_unmatched", F.try_divide(100 * F.col("n_unmatched"), "n")
    )


def addresses_without_location(raw_sales: DataFrame, hits: DataFrame) -> DataFrame:
    """Return sale addresses with a missing coordinate, flagging whether each was ever sent to the geocoder."""
    return (
        _geocoded_addresses(raw_sales, hits)
        .where(~has_coordinates())
        .select(
            "block", "street_name", "n", "first_month", "last_month", "was_searched"
        )
    )


def _geocoded_addresses(raw_sales: DataFrame, hits: DataFrame) -> DataFrame:
    addresses = (
        get_valid_sales(raw_sales)
        .select(*SALE_KEY)
        .distinct()
        .groupBy("block", "street_name")
        .agg(
            F.count("*").alias("n"),
            F.min(F.to_date("transaction_month")).alias("first_month"),
            F.max(F.to_date("transaction_month")).alias("last_month"),
        )
        .withColumns(
            {
                column: format_month(F.col(column))
                for column in ("first_month", "last_month")
            }
        )
    )
    geocode_lookup = hits.select(
        "search_val", *LOCATION_COLUMNS, F.lit(True).alias("was_searched")
    )
    return geocode(addresses, street_address(), geocode_lookup).fillna(
        {"was_searched": False}
    )


def _pairs_by_group(old_pairs: DataFrame, new_pairs: DataFrame) -> DataFrame:
    """Return one row per group of ``flat_ids``, with its amenity ``lists`` from both snapshots."""
    snapshots = {"before": old_pairs, "after": new_pairs}
    pair_arrays = {
        state: group_pairs_into_arrays(pairs.where(F.col("distance_km").isNotNull()))
        for state, pairs in snapshots.items()
    }
    entry = F.struct("state", "kind", "amenity_id", "nearest_km")
    groups = (
        labelled("state", pair_arrays)
        .withColumns(
            {
                "flat_ids": F.sort_array("flat_id"),
                "nearest_km": F.array_min("distance_km"),
            }
        )
        .repartition("flat_ids")
        .groupBy("flat_ids")
        .agg(F.collect_list(entry).alias("lists"))
    )
    return materialize(
        groups.withColumn("group_id", F.monotonically_increasing_id()), repetitive=True
    )


def _diff_amenity_lists(kind: str) -> Column:
    def filter_lists(state: str) -> Column:
        return F.filter(
            "lists", lambda entry: (entry["kind"] == kind) & (entry["state"] == state)
        )

    before, after = (
        F.flatten(filter_lists(state)["amenity_id"]) for state in ("before", "after")
    )
    return F.struct(
        F.size(F.array_except(after, before)).alias("n_added"),
        F.size(F.array_except(before, after)).alias("n_removed"),
        F.array_min(filter_lists("after")["nearest_km"]).alias("nearest_km"),
    )
