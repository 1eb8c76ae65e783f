"""Test that joins and merges return the same rows under every strategy and avoid skew from hot keys."""

import pytest
from pyspark.sql import functions as F

from flatscope.operators import merge
from flatscope.operators.joins import filter_by_keys, lookup_join, prefilter_history
from flatscope.operators.sizing import repartition_small_input
from flatscope.session import create_local_df
from flatscope.storage.scratch import materialize
from tests.support import (
    BROADCAST_THRESHOLD_KEY,
    get_physical_plan,
    spark_setting,
    to_sorted_tuples,
)


@pytest.fixture
def facts(spark):
    """Return a skewed fact table: a third of the rows share one key, and a tenth of the rest have a null key."""
    key_expr = "CASE WHEN id % 3 = 0 THEN 7 WHEN id % 10 > 0 THEN id % 500 END"
    return spark.range(3000).selectExpr("id AS fact_id", f"{key_expr} AS key")


@pytest.fixture
def lookup(spark):
    return create_local_df(
        spark,
        [(key, key % 4) for key in range(300)] + [(7, 9), (None, 5)],
        "key int, detail int",
    )


def test_lookup_is_broadcast_only_within_threshold(spark, facts, lookup):
    assert "BroadcastHashJoin" in get_physical_plan(lookup_join(facts, lookup, ["key"]))
    with spark_setting(spark, BROADCAST_THRESHOLD_KEY, 100):
        assert "Broadcast" not in get_physical_plan(lookup_join(facts, lookup, ["key"]))


def test_lookup_join_rejects_join_types_that_would_duplicate_lookup_rows(facts, lookup):
    with pytest.raises(ValueError, match="full"):
        lookup_join(facts, lookup, ["key"], "full")


def test_small_key_filter_is_pushed_down_to_scan(spark, facts):
    keys_df = create_local_df(spark, [(7,), (11,)], "key bigint")
    assert "PushedFilters: [In(key" in get_physical_plan(
        filter_by_keys(materialize(facts), keys_df, "key")
    )


def test_large_history_is_prefiltered_by_small_batch(spark, facts):
    batch_df = create_local_df(spark, [(11,), (999,), (None,)], "key bigint")
    with spark_setting(spark, BROADCAST_THRESHOLD_KEY, 1000):
        assert set(
            to_sorted_tuples(prefilter_history(batch_df, facts, ["key"]), "key")
        ) == {(11,)}
        assert to_sorted_tuples(merge.absent_from(batch_df, facts, ["key"])) == [
            (None,),
            (999,),
        ]
        assert prefilter_history(facts, batch_df, ["key"]) is batch_df


@pytest.mark.parametrize(
    "kilobytes, tasks", [(10, 1), (200, 3), (5_000, 8), (50_000, 1)]
)
def test_partition_count_scales_with_size_only_for_small_inputs(
    spark, kilobytes, tasks
):
    eight_byte_rows = spark.range(0, kilobytes * 128, numPartitions=1)
    assert repartition_small_input(eight_byte_rows).rdd.getNumPartitions() == tasks


def test_first_and_last_per_key_return_whole_rows(spark):
    rows = [
        ("a", 2, "x"),
        ("a", 1, None),
        ("a", 1, None),
        ("a", 3, "y"),
        (None, 5, "z"),
    ]
    df = create_local_df(spark, rows, "key string, row_id int, detail string")
    assert to_sorted_tuples(merge.first_per_key(df, ["key"], ["row_id"])) == [
        (None, 5, "z"),
        ("a", 1, None),
    ]
    assert to_sorted_tuples(merge.last_per_key(df, ["key"], ["row_id"])) == [
        (None, 5, "z"),
        ("a", 3, "y"),
    ]


def test_new_ids_are_unique_and_independent_of_partitioning(spark):
    existing_df = create_local_df(spark, [(41,), (-3,)], "item_id bigint")
    names_df = spark.range(200).select(F.col("id").cast("string").alias("name"))
    rows_with_ids = to_sorted_tuples(
        merge.with_unused_ids(names_df, existing_df, "item_id", ["name"])
    )
    assert len({item_id for _, item_id in rows_with_ids if item_id > 41}) == 200
    assert (
        to_sorted_tuples(
            merge.with_unused_ids(
                names_df.repartition(3), existing_df, "item_id", ["name"]
            )
        )
        == rows_with_ids
    )


@pytest.mark.parametrize(
    "batches", [[(1, 2, 3)], [(3,), (1,), (2,)], [(2,), (2, 3), (1, 2)]]
)
def test_merge_listings_is_order_independent_and_preserves_ids(spark, batches):
    values_by_row_id = {1: ("first", "old"), 2: ("second", "newer"), 3: ("third", None)}
    schema = "item_id bigint, name string, fixed string, free string, first_row_id bigint, last_row_id bigint"
    target_df = create_local_df(spark, [], schema)
    ids = set()
    for batch in batches:
        rows = [(row_id, "a", *values_by_row_id[row_id]) for row_id in batch]
        batch_df = create_local_df(
            spark, rows, "row_id bigint, name string, fixed string, free string"
        )
        listings_df = merge.get_latest_listings(batch_df, "name", ["fixed"], ["free"])
        target_df = materialize(
            merge.merge_listings(
                target_df, listings_df, "name", ["fixed"], ["free"], "item_id"
            )
        )
        ids.update(to_sorted_tuples(target_df, "item_id"))
    assert to_sorted_tuples(target_df.drop("item_id")) == [("a", "first", None, 1, 3)]
    assert len(ids) == 1
