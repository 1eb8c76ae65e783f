"""Deduplication and upsert operators.

Rows are deduplicated by aggregation, never by a window: each task partially aggregates its own rows,
so a key that is repeated a billion times is shuffled only once per task.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flatscope.operators.columns import union_by_name
from flatscope.operators.joins import lookup_join, prefilter_history


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row for each key, ordered by ``order_by``."""
    return _one_per_key(df, keys, order_by, F.min)


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row for each key, ordered by ``order_by``."""
    return _one_per_key(df, keys, order_by, F.max)


def first_per_new_key(
    incoming: DataFrame, stored: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first incoming row for each key not in ``stored``. Incoming keys and ``order_by`` must not be null.

    Stored keys are included in the same aggregation and sort first, as their ``order_by`` is null. This takes
    one shuffle; a join afterwards would take a second one whenever a key is a floating-point number.
    """
    candidates_df = union_by_name(
        [incoming, prefilter_history(incoming, stored.select(*keys), keys)]
    )
    return first_per_key(candidates_df, keys, order_by).where(
        F.col(order_by[0]).isNotNull()
    )


def absent_from(
    incoming: DataFrame, stored: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the incoming rows whose key is not in ``stored`` (anti join). A key containing null never matches."""
    stored_keys_df = prefilter_history(incoming, stored.select(*keys), keys).distinct()
    return incoming.join(stored_keys_df, list(keys), "left_anti").select(
        *incoming.columns
    )


def replace_by_key(
    stored: DataFrame, incoming: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Upsert ``incoming`` into ``stored``, replacing matched rows entirely. Keys must be unique on both sides."""
    return union_by_name(
        [stored.join(incoming, list(keys), "left_anti"), incoming]
    ).select(*stored.columns)


def with_unused_ids(
    df: DataFrame, stored: DataFrame, id_column: str, keys: Sequence[str]
) -> DataFrame:
    """Assign surrogate ids above the maximum stored id, without a global sort. The ids may have gaps.

    Partitioning and sorting by the unique ``keys`` first ensures that a retried task assigns the same ids.
    """
    max_id = stored.agg(F.coalesce(F.max(id_column), F.lit(0))).scalar()
    sorted_df = df.repartition(*keys).sortWithinPartitions(*keys)
    return sorted_df.withColumn(id_column, max_id + 1 + F.monotonically_increasing_id())


def get_latest_listings(
    df: DataFrame, key: str, immutable: Sequence[str], mutable: Sequence[str]
) -> DataFrame:
    """Deduplicate successive downloads into one row per non-null key.

    ``immutable`` columns come from the smallest ``row_id`` and ``mutable`` ones from the largest, nulls
    included. Both ids are kept, as ``first_row_id`` and ``last_row_id``.
    """
    return (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(
            F.min(F.struct(F.col("row_id").alias("first_row_id"), *immutable)).alias(
                "first"
            ),
            F.max(F.struct(F.col("row_id").alias("last_row_id"), *mutable)).alias(
                "last"
            ),
        )
        .select(key, "first.*", "last.*")
    )


def merge_listings(
    stored: DataFrame,
    listings: DataFrame,
    key: str,
    immutable: Sequence[str],
    mutable: Sequence[str],
    id_column: str,
) -> DataFrame:
    """Upsert the output of ``get_latest_listings`` into ``stored``, preserving existing ids.

    Conflicts are resolved by row id, so the merge is idempotent and independent of batch order.
    A stored row without row ids is treated as older than every download.
    """
    listing = F.col("_listing")
    is_earlier = listing["first_row_id"] < F.col("first_row_id")
    is_later = listing["last_row_id"] >= F.coalesce(
        "last_row_id", listing["last_row_id"]
    )

    def update_when(columns: Sequence[str], condition: Column) -> dict[str, Column]:
        return {
            column: F.when(condition, listing[column]).otherwise(F.col(column))
            for column in columns
        }

    joined_df = lookup_join(
        stored,
        listings.select(key, F.struct(*listings.columns).alias("_listing")),
        [key],
    )
    updates = update_when(["first_row_id", *immutable], is_earlier) | update_when(
        ["last_row_id", *mutable], is_later
    )
    inserts_df = with_unused_ids(
        absent_from(listings, stored, [key]), stored, id_column, [key]
    )
    return union_by_name([joined_df.withColumns(updates).drop("_listing"), inserts_df])


def _one_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], agg_func: Callable
) -> DataFrame:
    other_columns = [
        column for column in df.columns if column not in (*keys, *order_by)
    ]
    deduplicated_df = df.groupBy(*keys).agg(
        agg_func(F.struct(*order_by, *other_columns)).alias("winner")
    )
    return deduplicated_df.select(*keys, "winner.*").select(*df.columns)
