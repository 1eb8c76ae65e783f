"""Tests for reading raw input tables and parsing their documents. The malformed documents are synthetic."""

import csv
import random
from datetime import date

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from flatscope.queries import scans
from flatscope.session import create_local_df
from flatscope.sources.amenity_files import read_stations
from flatscope.sources.documents import field_by_name, parse_csv, parse_json
from flatscope.sources.geocoder import locate_landmark
from flatscope.sources.inputs import Inputs, SchemaMismatch
from flatscope.sources.resale_files import as_landed_rows
from tests import brute_force
from tests.support import (
    RUN_DATE,
    create_input_table,
    create_input_df,
    get_physical_plan,
    to_sorted_tuples,
)

DOCUMENT_SCHEMA = "file_id bigint, body string"


def test_parse_csv_does_not_truncate_large_fields_or_files(spark):
    field = 'x, ""y""' * 100_000
    body = "note\n" + f'"{field}"\n' + "short\n" * 200_000
    note_counts_df = (
        parse_csv(create_local_df(spark, [(1, body)], DOCUMENT_SCHEMA))
        .groupBy(field_by_name("note"))
        .count()
    )
    assert dict(to_sorted_tuples(note_counts_df)) == {
        "short": 200_000,
        field.replace('""', '"'): 1,
    }


def test_parse_csv_does_not_split_on_bare_carriage_return(spark):
    records_df = parse_csv(
        create_local_df(
            spark, [(1, 'name,lat\r\nElm\rMall,1.3\r\n\r\n"Ash",2\n')], DOCUMENT_SCHEMA
        )
    )
    assert to_sorted_tuples(
        records_df.select(field_by_name("name"), field_by_name("lat"))
    ) == [("Ash", "2"), ("Elm\rMall", "1.3")]


def test_parse_json_returns_null_for_malformed_documents(spark):
    valid = ['{"a": "x"}', ' {"other": [1, {}], "a": "x"}\n']
    malformed = [
        '{"a": "x"',
        '{"a": "x"} extra',
        '{"a": "x"}}',
        '{"a": "x",}',
        "{'a': 'x'}",
        '[{"a": "x"}]',
        "<p>",
        "",
    ]
    malformed += [
        '{"a": "x"},"found":1',
        '{"a": "x", "b": NaN}',
        '{"a": "x"},{}',
        '{"a": "x"}],"b":[1',
    ]
    parsed_df = parse_json(
        create_local_df(spark, list(enumerate(valid + malformed)), DOCUMENT_SCHEMA),
        "a string",
    )
    assert [a for _, a in to_sorted_tuples(parsed_df, "file_id", "document.a")] == [
        "x"
    ] * len(valid) + [None] * len(malformed)


def test_station_rows_are_numbered_before_filtering(spark):
    page = """<table class="sortable">
        <tr><th rowspan="2">Opening</th><th colspan="2">Name</th></tr>
        <tr><th>Chinese</th><th>English • Malay</th></tr>
        <tr><td colspan="3">Circle Line</td></tr>
        <tr><td rowspan="2">9 March 1994<sup>[3]</sup>[12]</td><td>甲</td><td><a>Elm &amp; Ash</a>&nbsp;• Elma</td></tr>
        <tr><td>乙</td><td>Birch</td></tr>
        <tr><td>Mid-2027</td><td>丙</td><td>Vague</td></tr>
        <tr><td>31 June 2001</td><td>丁</td><td>Impossible</td></tr>
        <tr><td>26 April 2024</td><td>戊</td><td>Tomorrow</td></tr>
        <tr><td>25 April 2024</td><td>己</td><td>Today</td></tr>
        <tr><td>1 May 2000</td></tr>
        </table>"""
    files_df = create_input_df(
        spark,
        "amenity_files",
        [{"kind": "station_html", "body": body} for body in (page, "", "<h1>503")],
    )
    assert to_sorted_tuples(read_stations(files_df, RUN_DATE)) == [
        (1, 2, "Elm & Ash", date(1994, 3, 9)),
        (1, 3, "Birch", date(1994, 3, 9)),
        (1, 7, "Today", RUN_DATE),
    ]


def test_station_scan_matches_brute_force(spark, medium_input):
    expected = brute_force.expected_listed_stations(medium_input)
    assert (
        expected
        and to_sorted_tuples(scans.station_table_scan(spark, medium_input)) == expected
    )


def test_resale_rows_are_numbered_by_file_and_line(spark):
    files = [
        {"file_id": 9, "body": "month\n2024-03\n2024-04"},
        {"file_id": 2, "body": "x,month\n1,2024-05\n"},
    ]
    landed_df = as_landed_rows(create_input_df(spark, "resale_files", files))
    assert (
        landed_df.drop("file_id").dtypes
        == create_input_df(spark, "resale_rows", []).dtypes
    )
    assert to_sorted_tuples(landed_df, "file_id", "row_id", "month") == [
        (2, 1, "2024-05"),
        (9, 1, "2024-03"),
        (9, 2, "2024-04"),
    ]


def test_valuation_amenities_fall_back_to_coordinate_files(spark, tmp_path):
    duplicate_files = [
        {"kind": "mall_csv", "body": "name,lat,lon\nElm Mall,1.3,103.8"}
    ] * 2
    pq.write_table(
        create_input_table("amenity_files", duplicate_files),
        tmp_path / "amenity_files.parquet",
    )
    assert to_sorted_tuples(Inputs(spark, str(tmp_path)).valuation_amenities()) == [
        ("mall", "Elm Mall", 1.3, 103.8)
    ]


def test_landmark_without_geocoder_response_has_null_coordinates(spark):
    assert locate_landmark(create_input_df(spark, "geocoder_responses", [])) == (
        None,
        None,
    )


def test_read_checked_raises_on_schema_mismatch(spark, tmp_path):
    schools = create_input_table("school_rows", [{}]).drop_columns(
        ["school_name", "postal_code"]
    )
    pq.write_table(
        schools.append_column("postal_code", pa.array([12345])),
        tmp_path / "school_rows.parquet",
    )
    with pytest.raises(
        SchemaMismatch,
        match="school_name .* missing; postal_code should be string but is bigint",
    ):
        Inputs(spark, str(tmp_path)).read_checked("school_rows")


def test_scans_use_predicate_pushdown_and_column_pruning(spark, small_input):
    plan = get_physical_plan(scans.geocoder_first_hits(spark, small_input))
    assert "EqualTo(page_num,1)" in plan and "fetched_at" not in plan
    assert "EqualTo(kind,station_html)" in get_physical_plan(
        scans.station_table_scan(spark, small_input)
    )
