"""Test the initial setup and daily runs end to end, including idempotency and failure recovery."""

from functools import partial

import pytest
from pyspark.sql import functions as F

from flatscope.functions.geo import Point
from flatscope.plans import enrichment, runs
from flatscope.plans.history import import_history
from flatscope.queries import loads
from flatscope.queries.context import INTEGRATED_TABLES
from flatscope.queries.enrichment import amenity_radius_counts
from flatscope.schemas import CORE_SCHEMAS, COUNT_COLUMNS
from flatscope.session import create_local_df
from flatscope.sources.cpi import get_latest_index
from flatscope.sources.inputs import Inputs
from flatscope.storage.warehouse import AMENITY_TABLES, Warehouse
from tests import brute_force
from tests.support import (
    RUN_DATE,
    SimulatedJobFailure,
    assert_same_rows,
    run_sql,
    run_named_query,
    stopping_before,
    to_sorted_tuples,
)


@pytest.fixture
def stored(spark, awkward_input, warehouse) -> Warehouse:
    import_history(Inputs(spark, awkward_input), warehouse, INTEGRATED_TABLES)
    return warehouse


def get_expected_row_counts(input_dir: str) -> dict[str, tuple[int, int]]:
    """Return the expected (total rows, rows with coordinates) for each table."""
    stations = brute_force.expected_loaded_stations(input_dir)
    schools_sql = "SELECT DISTINCT school_name FROM school_rows WHERE mainlevel_code = 'PRIMARY' AND school_name NOTNULL"
    supermarkets_sql = "SELECT DISTINCT premise_address FROM supermarket_rows WHERE premise_address NOTNULL"
    geolocated_queries = {
        "int_resale_prices": "resale_geocode_load",
        "stg_parks": "park_load",
        "int_parks": "park_load",
        "stg_reservoirs": "reservoir_load",
        "int_pri_schools": "school_load",
        "int_supermarkets": "supermarket_load",
    }
    return {
        "stg_resale_prices": (len(run_named_query(input_dir, "backfilled_sales")), 0),
        "stg_mrts": (len(stations), 0),
        "int_mrts": (len(stations), sum(None not in station for station in stations)),
        "stg_pri_schools": (len(run_sql(input_dir, schools_sql)), 0),
        "stg_supermarkets": (len(run_sql(input_dir, supermarkets_sql)), 0),
        **{
            table: (len(run_named_query(input_dir, query)),) * 2
            for table, query in geolocated_queries.items()
        },
        **{tables.pairs: (0, 0) for tables in AMENITY_TABLES.values()},
    }


@pytest.mark.parametrize("input_name", ["small_input", "empty_input"])
def test_initial_setup_creates_and_populates_all_tables(spark, request, input_name):
    input_dir = request.getfixturevalue(input_name)
    row_counts = {
        name: tuple(counts)
        for name, *counts in to_sorted_tuples(loads.initial_setup_run(spark, input_dir))
    }
    assert row_counts == get_expected_row_counts(input_dir)


def test_initial_setup_recovers_from_failure_without_duplicates(
    spark, awkward_input, warehouse
):
    run = partial(
        runs.run_initial_setup, spark, awkward_input, warehouse.folder, RUN_DATE
    )
    with stopping_before("/int_"), pytest.raises(SimulatedJobFailure):
        run()
    run()
    expected = {
        name: n_rows
        for name, (n_rows, _) in get_expected_row_counts(awkward_input).items()
    }
    assert {
        name: warehouse.table(name).read().count() for name in CORE_SCHEMAS
    } == expected


def test_daily_run_appends_and_enriches_new_sales(spark, any_input):
    flats_df = loads.daily_run(spark, any_input)
    assert_same_rows(
        flats_df.drop("flat_id"), run_named_query(any_input, "sales_after_daily_run")
    )
    flats = flats_df.toPandas()
    old = flats[flats.origin == "stored"]
    new = flats[flats.origin == "landed"]
    assert (
        flats.flat_id.is_unique
        and (old.flat_id == old.source_id).all()
        and new.flat_id.min() > old.flat_id.max()
    )


def test_daily_run_succeeds_on_empty_input(spark, empty_input):
    assert loads.daily_run(spark, empty_input).isEmpty()


def test_daily_run_recovers_from_failure_before_each_write_and_is_idempotent(
    spark, awkward_input, warehouse
):
    run = partial(runs.run_daily, spark, awkward_input, warehouse.folder, RUN_DATE)
    import_history(Inputs(spark, awkward_input), warehouse)
    for write_pattern in (
        "stg_resale_prices",
        "int_resale_prices.*append",
        "int_nearest_parks",
        "int_resale_prices.*replace",
    ):
        with stopping_before(write_pattern), pytest.raises(SimulatedJobFailure):
            run()
    run()
    flats_df = warehouse.flats.read()
    pairs_df = warehouse.pairs()
    expected = run_named_query(awkward_input, "sales_after_daily_run").drop_columns(
        ["origin", "source_id"]
    )
    assert_same_rows(flats_df.select(expected.column_names), expected)
    assert (
        pairs_df.count()
        == pairs_df.distinct().count()
        == sum(flats_df.groupBy().sum(*COUNT_COLUMNS.values()).first())
    )

    run()
    assert_same_rows(warehouse.flats.read(), flats_df)
    assert_same_rows(warehouse.pairs(), pairs_df)


def test_restart_skips_completed_amenity_kinds(stored):
    enrichment.count_amenities(stored, ["mrt"])
    station_files = stored.pairs(["mrt"]).inputFiles()
    enrichment.store_pairs(stored)
    assert {kind for (kind,) in to_sorted_tuples(stored.pairs(), "kind")} == set(
        COUNT_COLUMNS
    )
    assert stored.pairs(["mrt"]).inputFiles() == station_files


def test_restart_counts_existing_pairs_even_if_amenities_changed(stored):
    enrichment.store_pairs(stored, ["school"])
    stored.table("int_pri_schools").update(lambda schools_df: schools_df.limit(0))
    enrichment.count_amenities(stored, ["school"])
    assert (
        stored.flats.read().groupBy().sum(COUNT_COLUMNS["school"]).first()[0]
        == stored.pairs(["school"]).count()
        > 0
    )


def test_successive_cpi_releases_fill_nulls_without_overwriting(
    spark, awkward_input, stored
):
    responses_df = Inputs(spark, awkward_input).read("cpi_responses")
    for response_id in (1, 2, 3, 4, 1):
        cpi_index = get_latest_index(
            responses_df.where(F.col("response_id") == response_id)
        )
        enrichment.update_flats(
            stored, partial(enrichment.with_real_price, index=cpi_index)
        )
    actual_df = stored.flats.read().selectExpr(
        "flat_id", "cpi_response_id AS response_id", "real_resale_price"
    )
    assert_same_rows(actual_df, run_named_query(awkward_input, "real_price_retry"))


def test_cbd_distance_is_set_once_landmark_is_known_and_never_overwritten(stored):
    def update_and_read_distances(landmark: Point) -> list[tuple]:
        enrichment.update_flats(
            stored, partial(enrichment.with_cbd_distance, landmark=landmark)
        )
        return to_sorted_tuples(
            stored.flats.read().dropna(subset="distance_from_cbd"),
            "flat_id",
            "distance_from_cbd",
        )

    assert not update_and_read_distances(Point(1.28, None))
    distances = update_and_read_distances(Point(1.28, 103.85))
    assert distances and update_and_read_distances(Point(50.0, 8.0)) == distances


def test_update_is_noop_when_table_is_missing(warehouse):
    enrichment.update_flats(
        warehouse, partial(enrichment.with_cbd_distance, landmark=Point(1.28, 103.85))
    )
    assert not warehouse.flats.exists()


@pytest.mark.parametrize(
    "pair", [(1, 999, 0.5), (1, 1, None)], ids=["unknown amenity", "no distance"]
)
def test_invalid_pairs_fail_integrity_check(spark, stored, pair):
    table = stored.table("int_nearest_mrts")
    table.append(create_local_df(spark, [pair], table.schema))
    with pytest.raises(enrichment.PairIntegrityError):
        enrichment.check_pairs(stored)
