"""Skew-tolerant joins, for data where one key accounts for a large share of the rows.

A side within the session's broadcast limit is broadcast, so the other is not shuffled at all.
Otherwise, the rows of each hot key are salted by a hash of their id columns (those named ``*_id``,
or else all columns), and only that key's rows on the other side are replicated for every salt value.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flatscope.operators.columns import labelled
from flatscope.operators.sizing import (
    broadcast_limit,
    estimated_bytes,
    input_bytes,
    shuffle_partitions,
)

ROWS_PER_TASK = 100_000
PAIRS_PER_TASK = 10_000_000
MAX_INLINE_KEYS = 100

# Key frequencies are estimated from a small sample. This only affects partitioning: every row is joined.
SKEW_SAMPLE_FRACTION = 0.01

# Only the hottest keys are salted; any other key accounts for under a thousandth of the work.
_MAX_SALTED_KEYS = 1000

# Salted keys hash to arbitrary partitions, so it takes several per partition to balance the load.
_MAX_SALTS_PER_PARTITION = 8

# Maps the hash of a hot key to its number of salt values.
_SaltCounts = dict[int, int]


def lookup_join(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    condition: Column | None = None,
    sizes: DataFrame | None = None,
    key_by_key: bool = False,
) -> DataFrame:
    """Inner, left or semi join on equal ``keys`` and an optional ``condition``, for a lookup with few rows per key.

    Hot keys are detected by sampling ``fact_df``, which computes it a second time. A caller that has
    already stored each key's ``n_rows`` can pass that table as ``sizes`` instead.
    ``key_by_key`` forces a sort-merge join at any size, so that fact rows with the same key are adjacent.
    """
    if how not in ("inner", "left", "left_semi"):
        raise ValueError(f"Copied lookup rows rule out a join of type {how!r}.")
    limit = broadcast_limit(fact_df.sparkSession)
    if key_by_key:
        lookup_df = lookup_df.hint("merge")
    elif estimated_bytes(lookup_df) <= limit:
        return _join(fact_df, F.broadcast(lookup_df), keys, how, condition)
    if input_bytes(fact_df) > limit and (
        salt_counts := _salt_counts_for_rows(fact_df, keys, sizes)
    ):
        fact_df, lookup_df = _salt_and_replicate(
            fact_df,
            _align_key_types(lookup_df, fact_df, keys),
            keys,
            salt_counts,
            "_shard",
        )
        return _join(fact_df, lookup_df, [*keys, "_shard"], how, condition).drop(
            "_shard"
        )
    return _join(fact_df, lookup_df, keys, how, condition)


def pair_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    condition: Column | None = None,
    right_fanout: int = 1,
) -> DataFrame:
    """Inner join on equal ``keys`` and an optional ``condition``, where either side may be skewed.

    Hot keys are salted on both sides, which splits their pairs into blocks so no task gets all of a key's rows.
    ``right_fanout`` is the number of times ``explode`` has repeated each right row, which the optimizer's size
    estimate ignores.
    """
    limit = broadcast_limit(left.sparkSession)
    right_bytes = estimated_bytes(right)
    if right_bytes * right_fanout <= limit:
        return _join(left, F.broadcast(right), keys, "inner", condition)

    right = _align_key_types(right, left, keys)
    left_salt_counts, right_salt_counts = _salt_counts_for_pairs(left, right, keys)
    salt_columns = []
    if left_salt_counts:
        left, right = _salt_and_replicate(
            left, right, keys, left_salt_counts, "_left_shard"
        )
        salt_columns.append("_left_shard")
    if right_salt_counts:
        right, left = _salt_and_replicate(
            right, left, keys, right_salt_counts, "_right_shard"
        )
        salt_columns.append("_right_shard")
    if right_bytes <= limit:
        # Without a hint, Spark would broadcast all the exploded rows because it underestimates their size.
        right = right.hint("shuffle_hash")
    elif right_fanout > 1:
        # The estimate can still fall under the broadcast limit after column pruning.
        right = right.hint("merge")
    return _join(left, right, [*keys, *salt_columns], "inner", condition).drop(
        *salt_columns
    )


def filter_by_keys(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Return the rows whose ``key`` appears in ``keys_df``.

    A short key list becomes an ``isin`` filter, which unlike a join is pushed down to the scan and skips whole files.
    """
    key_values = [row[key] for row in keys_df.select(key).take(MAX_INLINE_KEYS + 1)]
    if len(key_values) <= MAX_INLINE_KEYS:
        return df.where(F.col(key).isin(key_values))
    return lookup_join(df, keys_df.select(key), [key], "left_semi")


def prefilter_history(
    batch_df: DataFrame, history_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Filter ``history_df`` to the join keys in ``batch_df`` if the history is large and the batch is small.

    Spark cannot broadcast the left side of an anti join and would shuffle the whole history
    to match a few rows. A broadcast semi join drops the non-matching rows before the shuffle.
    """
    limit = broadcast_limit(batch_df.sparkSession)
    batch_keys_df = batch_df.select(*keys)
    if (
        input_bytes(batch_df) <= limit < input_bytes(history_df)
        and estimated_bytes(batch_keys_df) <= limit
    ):
        return history_df.join(F.broadcast(batch_keys_df), list(keys), "left_semi")
    return history_df


def _salt_counts_for_rows(
    df: DataFrame, keys: Sequence[str], sizes: DataFrame | None
) -> _SaltCounts:
    if sizes is None:
        stats_df = (
            _sample_key_hashes(df, keys)
            .groupBy("key_hash")
            .agg((F.count("*") / SKEW_SAMPLE_FRACTION).alias("n_rows"))
        )
    else:
        stats_df = sizes.select(F.xxhash64(*keys).alias("key_hash"), "n_rows")
    return dict(
        _find_hot_keys(
            stats_df.select(
                "key_hash", (F.col("n_rows") / ROWS_PER_TASK).alias("tasks")
            )
        )
    )


def _salt_counts_for_pairs(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> tuple[_SaltCounts, _SaltCounts]:
    """Return salt counts for each side that make the blocks roughly square, which minimises row replication."""
    n_left, n_right = (
        F.greatest(F.count_if(F.col("side") == side), F.lit(1)) / SKEW_SAMPLE_FRACTION
        for side in "lr"
    )
    stats_df = (
        labelled(
            "side",
            {"l": _sample_key_hashes(left, keys), "r": _sample_key_hashes(right, keys)},
        )
        .groupBy("key_hash")
        .agg((n_left * n_right / PAIRS_PER_TASK).alias("tasks"), n_left / n_right)
    )
    left_salt_counts, right_salt_counts = {}, {}
    for key_hash, n_tasks, size_ratio in _find_hot_keys(stats_df):
        n_left_salts = min(math.ceil(math.sqrt(n_tasks * size_ratio)), n_tasks)
        if n_left_salts > 1:
            left_salt_counts[key_hash] = n_left_salts
        if n_left_salts < n_tasks:
            right_salt_counts[key_hash] = math.ceil(n_tasks / n_left_salts)
    return left_salt_counts, right_salt_counts


def _sample_key_hashes(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return df.select(F.xxhash64(*keys).alias("key_hash")).sample(
        SKEW_SAMPLE_FRACTION, seed=0
    )


def _find_hot_keys(stats_df: DataFrame) -> list[tuple]:
    """Collect the keys that need several ``tasks``, rounding the count up and capping it by shuffle parallelism."""
    max_salts = _MAX_SALTS_PER_PARTITION * shuffle_partitions(stats_df.sparkSession)
    hot_keys_df = (
        stats_df.where(F.col("tasks") > 1)
        .orderBy(F.desc("tasks"))
        .limit(_MAX_SALTED_KEYS)
    )
    return hot_keys_df.withColumn(
        "tasks", F.least(F.ceil("tasks"), F.lit(max_salts))
    ).collect()


def _salt_and_replicate(
    skewed_df: DataFrame,
    other_df: DataFrame,
    keys: Sequence[str],
    salt_counts: _SaltCounts,
    salt_column: str,
) -> tuple[DataFrame, DataFrame]:
    """Assign each ``skewed_df`` row one salt value, and replicate each ``other_df`` row for all salts of its key."""
    key_hash = F.xxhash64(*keys)
    count_map = F.map_from_arrays(
        F.lit(list(salt_counts)).cast("array<bigint>"),
        F.lit(list(salt_counts.values())),
    )
    n_salts = F.when(key_hash.isin(*salt_counts), count_map[key_hash]).otherwise(1)
    id_columns = [
        name for name in skewed_df.columns if name.endswith("_id") and name not in keys
    ] or skewed_df.columns
    return (
        skewed_df.withColumn(
            salt_column, F.pmod(F.xxhash64(*id_columns), n_salts).cast("int")
        ),
        other_df.withColumn(salt_column, F.explode(F.sequence(F.lit(0), n_salts - 1))),
    )


def _align_key_types(
    df: DataFrame, reference_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Cast the join keys to their types in ``reference_df``, as equal values of different types hash differently."""
    return df.withColumns(
        {key: F.col(key).cast(reference_df.schema[key].dataType) for key in keys}
    )


def _join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str,
    condition: Column | None,
) -> DataFrame:
    key_aliases = {key: f"_other_{key}" for key in keys}
    on = [F.expr(f"`{key}` = `{alias}`") for key, alias in key_aliases.items()]
    if condition is not None:
        on.append(condition)
    return left.join(right.withColumnsRenamed(key_aliases), on, how).drop(
        *key_aliases.values()
    )
