"""Tests for loading and refreshing amenities."""

from datetime import date

from flatscope.plans import amenity_loads, runs
from flatscope.queries import loads
from flatscope.sources.inputs import Inputs
from flatscope.storage.warehouse import AMENITY_TABLES
from tests import brute_force
from tests.awkward_inputs import GEOCODER_RESPONSES, BASE_LOCATION, make_school
from tests.support import (
    RUN_DATE,
    create_input_df,
    run_named_query,
    to_sorted_tuples,
    write_inputs,
)


def test_station_load_keeps_first_occurrence_of_each_station(spark, medium_input):
    assert to_sorted_tuples(
        loads.station_load(spark, medium_input)
    ) == brute_force.expected_loaded_stations(medium_input)


def test_stations_with_missing_coordinates_are_retained_and_reported(spark, tmp_path):
    def make_station_page(*stations: tuple[str, int]) -> dict:
        header = "<tr><th>Stations</th></tr><tr><th>English • Malay</th><th>Chinese</th><th>Opening</th></tr>"
        rows = "".join(
            f"<tr><td>{name}</td><td>甲</td><td>1 May {year}</td></tr>"
            for name, year in stations
        )
        return {
            "kind": "station_html",
            "body": f'<table class="sortable">{header}{rows}</table>',
        }

    pages = [
        make_station_page(("1 ELM ST", 2001), ("3 ELM ST", 2002)),
        make_station_page(("Never searched", 2003), ("3 ELM ST", 1990)),
    ]
    input_dir = write_inputs(
        tmp_path, {"amenity_files": pages, "geocoder_responses": GEOCODER_RESPONSES}
    )
    expected_stations = [
        ("1 ELM ST", date(2001, 5, 1), *BASE_LOCATION),
        ("3 ELM ST", date(2002, 5, 1), BASE_LOCATION[0], None),
        ("Never searched", date(2003, 5, 1), None, None),
    ]
    assert to_sorted_tuples(loads.station_load(spark, input_dir)) == expected_stations
    assert to_sorted_tuples(loads.unlocated_stations(spark, input_dir)) == [
        station[:2] for station in expected_stations[1:]
    ]


def test_refresh_inserts_only_new_names_and_preserves_existing_rows(
    spark, medium_input
):
    amenities_df = (
        Inputs(spark, medium_input).read("amenities").where("kind IN ('mrt', 'park')")
    )
    existing_rows = to_sorted_tuples(
        amenities_df,
        "amenity_id",
        "kind",
        "name",
        "opening_date",
        "latitude",
        "longitude",
    )
    parks = run_named_query(medium_input, "park_load").to_pylist()
    source_rows = [
        (None, "mrt", *station)
        for station in brute_force.expected_loaded_stations(medium_input)
    ]
    source_rows += sorted(
        (None, "park", park["park"], None, park["latitude"], park["longitude"])
        for park in parks
    )
    new_rows = [
        row
        for row in source_rows
        if row[1:3] not in {existing[1:3] for existing in existing_rows}
    ]

    assert 0 < len(new_rows) < len(source_rows)
    assert (
        to_sorted_tuples(loads.station_park_refresh(spark, medium_input))
        == new_rows + existing_rows
    )


def test_refresh_is_idempotent_and_ids_are_unique(spark, awkward_input, warehouse):
    table_names = [
        "stg_reservoirs",
        *(name for tables in AMENITY_TABLES.values() for name in tables[:2]),
    ]

    def refresh_and_read_tables() -> dict[str, list[tuple]]:
        runs.run_amenity_refresh(spark, awkward_input, warehouse.folder, RUN_DATE)
        return {
            name: to_sorted_tuples(warehouse.table(name).read()) for name in table_names
        }

    tables = refresh_and_read_tables()
    assert refresh_and_read_tables() == tables
    assert all(
        0 < len(rows) == len({row[0] for row in rows}) for rows in tables.values()
    )
    for staging_table, geocoded_table, _ in AMENITY_TABLES.values():
        assert {row[:2] for row in tables[geocoded_table]} <= {
            row[:2] for row in tables[staging_table]
        }


def test_school_upsert_preserves_existing_id(spark, warehouse):
    responses_df = create_input_df(spark, "geocoder_responses", GEOCODER_RESPONSES)

    def upsert_schools(*rows: dict) -> list[tuple]:
        merged_df = amenity_loads.load_schools(
            warehouse, create_input_df(spark, "school_rows", rows), responses_df
        )
        return to_sorted_tuples(
            merged_df,
            "name",
            "action",
            "postal_code",
            "sap_ind",
            "latitude",
            "amenity_id",
        )

    [(*_, elm_id)] = upsert_schools(make_school("Elm", row_id=1))
    ash, elm = upsert_schools(
        make_school("Elm", row_id=2, postal_code="000002", sap_ind=None),
        make_school("Ash", row_id=3),
    )
    assert elm == ("Elm", "updated", "000001", None, BASE_LOCATION[0], elm_id)
    assert ash[1] == "inserted" and ash[-1] > elm_id
