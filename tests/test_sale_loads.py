"""Test that sales staging and geocoding load the expected rows and are idempotent."""

from datetime import date
from pathlib import Path

import pytest

from flatscope.plans import sale_loads
from flatscope.queries import loads
from flatscope.sources.catalog import parse_datasets
from tests.awkward_inputs import CATALOG_RESPONSES, GEOCODER_RESPONSES, make_sale
from tests.support import (
    DEFAULT_SALE,
    assert_same_rows,
    create_input_df,
    recorded_plans,
    run_sql,
    run_named_query,
    to_sorted_tuples,
)


@pytest.fixture
def stage(spark, warehouse):
    return lambda *rows: sale_loads.stage_sales(
        warehouse, create_input_df(spark, "resale_rows", rows)
    )


@pytest.fixture
def responses(spark):
    return create_input_df(spark, "geocoder_responses", GEOCODER_RESPONSES)


def test_backfill_stages_valid_sales_with_unique_ids(spark, any_input):
    staged_df = loads.resale_backfill_load(spark, any_input)
    assert_same_rows(
        staged_df.drop("sale_id"), run_named_query(any_input, "backfilled_sales")
    )
    assert staged_df.select("sale_id").dropna().distinct().count() == staged_df.count()


def test_live_load_stages_new_sales_with_ids_above_existing_max(spark, any_input):
    staged_df = loads.resale_live_load(spark, any_input)
    assert_same_rows(
        staged_df.drop("sale_id"), run_named_query(any_input, "live_sales")
    )
    max_existing_id = run_sql(any_input, "SELECT max(flat_id) FROM flats")[0][0].as_py()
    assert (
        len(
            {
                sale_id
                for (sale_id,) in to_sorted_tuples(staged_df, "sale_id")
                if sale_id > max_existing_id
            }
        )
        == staged_df.count()
    )


def test_ids_are_sequential_and_rerun_does_not_advance_high_water_mark(
    stage, warehouse
):
    sparse_id_sales = [
        make_sale(row_id=1),
        make_sale(row_id=2**62, block="2", month="2024-03"),
    ]
    for _ in range(3):
        stage(*sparse_id_sales)
    assert (
        warehouse.staged_sales.last_id() == 2
        and len(list(Path(warehouse.staged_sales.folder).iterdir())) == 1
    )
    stage(*sparse_id_sales, make_sale(row_id=-(2**62), block="3"))
    assert to_sorted_tuples(warehouse.staged_sales.read(), "sale_id") == [
        (1,),
        (2,),
        (3,),
    ]


def test_load_prunes_staged_partitions_to_batch_months(spark, stage, warehouse):
    stage(*(make_sale(month=f"2024-0{month}") for month in range(1, 5)))
    pruned_files = list(
        Path(warehouse.staged_sales.folder).glob(
            "*/transaction_month=2024-0[12]/*.parquet"
        )
    )
    for file in pruned_files:
        # Deliberately corrupt the file so that the load fails if it reads it.
        file.write_bytes(b"unreadable")
    with recorded_plans(spark) as plans:
        inserted_df = stage(
            make_sale(month="2024-03"), make_sale(), make_sale(block="2")
        )
    assert len(pruned_files) == 2 and to_sorted_tuples(
        inserted_df, "transaction_month", "block"
    ) == [("2024-04", "2")]
    assert any("PartitionFilters: [transaction_month" in plan for plan in plans)


def test_file_load_applies_row_validation_and_skips_processed_files(spark, warehouse):
    def make_file(file_id: int, *months: str, lease: str = "65 years") -> dict:
        lines = (
            ",".join(
                map(str, [month, *(DEFAULT_SALE | {"remaining_lease": lease}).values()])
            )
            for month in months
        )
        return {
            "file_id": file_id,
            "body": "\n".join([",".join(["month", *DEFAULT_SALE]), *lines]),
        }

    def load_files(*files: dict) -> list[tuple]:
        inserted_df = sale_loads.stage_sale_files(
            warehouse, create_input_df(spark, "resale_files", files)
        )
        return to_sorted_tuples(inserted_df, "transaction_month", "remaining_lease")

    first_load = load_files(
        make_file(5, "2024-04", lease="64"),
        make_file(2, "", "03/2024", "2008-12", "2024-04"),
    )
    assert first_load == [("2024-04", "65 years")]
    quarantined = to_sorted_tuples(
        warehouse.table("quarantined_sales").read(), "dataset_id", "row_id", "reason"
    )
    assert quarantined == [
        ("file 2", 1, "missing month"),
        ("file 2", 2, "malformed month"),
    ]
    assert load_files(make_file(5, "2024-01"), make_file(6, "2024-02")) == [
        ("2024-02", "65 years")
    ]


def test_deduplication_ignores_remaining_lease(stage, warehouse):
    stage(make_sale(row_id=10))
    stage(
        make_sale(row_id=1, remaining_lease="64 years"),
        make_sale(row_id=2, town="alderton"),
    )
    staged = to_sorted_tuples(
        warehouse.staged_sales.read(), "sale_id", "row_id", "remaining_lease"
    )
    assert [row[1:] for row in staged] == [(10, "65 years"), (2, "65 years")]


@pytest.mark.parametrize(
    "run_date, months",
    [
        (date(2024, 1, 1), ["2023-12", "2024-01"]),
        (date(2024, 3, 31), ["2024-02", "2024-03"]),
    ],
)
def test_live_window_covers_current_and_previous_month(spark, run_date, months):
    sales = [
        make_sale(month=month)
        for month in ("2023-11", "2023-12", "2024-01", "2024-02", "2024-03", "2024-04")
    ]
    sales_df = create_input_df(
        spark, "resale_rows", [*sales, make_sale(month=months[0], dataset_id="old")]
    )
    datasets = parse_datasets(
        create_input_df(spark, "catalog_responses", CATALOG_RESPONSES)
    )
    assert to_sorted_tuples(
        sale_loads.filter_live_rows(sales_df, datasets, run_date), "month"
    ) == [(month,) for month in months]


def test_live_load_stages_nothing_without_live_dataset(spark, empty_input):
    assert loads.resale_live_load(spark, empty_input).isEmpty()


def test_each_staged_sale_is_geocoded_once(stage, warehouse, responses):
    stage(
        make_sale(),
        make_sale(block="2"),
        make_sale(block="3"),
        make_sale(block="never searched"),
    )
    assert sale_loads.geocode_new_sales(warehouse, responses).percent_unmatched == 50

    stage(make_sale(block="5"))
    stage(make_sale(resale_price=1.0))
    incremental_result = sale_loads.geocode_new_sales(warehouse, responses)
    assert (incremental_result.added.count(), incremental_result.percent_unmatched) == (
        2,
        0,
    )

    rerun_result = sale_loads.geocode_new_sales(warehouse, responses)
    assert rerun_result.added.isEmpty() and rerun_result.percent_unmatched is None
    matched_df = warehouse.staged_sales.read().where("block IN ('1', '5')")
    assert to_sorted_tuples(
        warehouse.flats.read(), "flat_id", "resale_price"
    ) == to_sorted_tuples(matched_df, "sale_id", "resale_price")
