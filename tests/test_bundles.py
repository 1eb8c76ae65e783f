"""Tests that bundling flat-amenity pairs into arrays is lossless regardless of row order or batching."""

import pytest
from pyspark.sql import functions as F

from flatscope.operators.bundles import bundle
from flatscope.plans import enrichment, proximity
from flatscope.session import create_local_df
from tests.support import local, spark_setting, to_sorted_tuples

PAIR_SCHEMA = "flat_id bigint, amenity_id bigint, distance_km double"
ARROW_BATCH_SIZE_KEY = "spark.sql.execution.arrow.maxRecordsPerBatch"


@pytest.mark.parametrize("batch_rows", [1, 7, 1000])
def test_exploding_bundles_restores_original_rows(spark, batch_rows):
    amenity_lists = [
        [(1, 0.5), (2, 0.0)],
        [(1, 0.5), (2, None)],
        [(0, 1.0)],
        [(None, 1.0)],
        [(3, 1.0), (3, 1.0), (4, 2.0)],
    ]
    pairs = [
        (flat_id, *entry)
        for entries in amenity_lists
        for flat_id in (None, 0, 2**62, 2**62 + 1, 5, 5)
        for entry in entries
    ]
    pairs_df = create_local_df(spark, pairs, PAIR_SCHEMA).coalesce(1)
    with spark_setting(spark, ARROW_BATCH_SIZE_KEY, batch_rows):
        per_flat_df = bundle(pairs_df, *pairs_df.columns).withColumn(
            "flat_id", F.explode("flat_id")
        )
        assert to_sorted_tuples(
            per_flat_df.select(
                "flat_id", F.inline(F.arrays_zip("amenity_id", "distance_km"))
            )
        ) == to_sorted_tuples(pairs_df)


def test_stored_pairs_are_compact_and_form_one_bundle_per_block(spark, warehouse):
    flats_df = spark.range(4000).selectExpr(
        "id AS flat_id", "1.3D + id % 100 / 1e5 AS latitude", "103.8D AS longitude"
    )
    parks_df = spark.range(25).selectExpr(
        "id AS amenity_id", "1.3D AS latitude", "103.8D + id / 1e4 AS longitude"
    )
    warehouse.flats.append(flats_df)
    warehouse.table("int_parks").append(parks_df)
    enrichment.count_amenities(warehouse)

    pairs_df = warehouse.pairs(["park"])
    assert (
        sum(local(file).stat().st_size for file in pairs_df.inputFiles())
        < pairs_df.count()
        == 100_000
    )
    assert (
        to_sorted_tuples(
            proximity.group_pairs_into_arrays(pairs_df).select(
                F.size("flat_id"), F.size("amenity_id")
            )
        )
        == [(40, 25)] * 100
    )


def test_price_view_retains_non_contiguous_pairs_duplicates_and_unmatched_amenities(
    spark, warehouse
):
    warehouse.flats.append(create_local_df(spark, [(1,), (2,), (3,)], "flat_id bigint"))
    warehouse.table("int_parks").append(
        create_local_df(spark, [(7, "Green")], "amenity_id bigint, name string")
    )
    pairs = [(1, 7, 0.5), (2, 7, 0.5), (9, 7, 0.5), (1, 8, 1.5), (2, 7, 0.5)]
    warehouse.table("int_nearest_parks").append(
        create_local_df(spark, pairs, PAIR_SCHEMA).coalesce(1)
    )

    view_rows = to_sorted_tuples(
        proximity.read_stored_price_view(warehouse),
        "kind",
        "flat_id",
        "amenity_id",
        "name",
    )
    expected_park_rows = [
        (1, 7, "Green"),
        (1, 8, None),
        (2, 7, "Green"),
        (2, 7, "Green"),
        (3, None, None),
    ]
    assert [
        row[1:] for row in view_rows if row[0] == "park"
    ] == expected_park_rows and len(view_rows) == len(expected_park_rows) + 9
