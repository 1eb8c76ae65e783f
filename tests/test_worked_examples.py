"""Tests with hand-computed results for edge-case inputs, to catch bugs shared by a query and its reference SQL."""

import pytest

from flatscope.queries import audits, loads, reports, scans
from tests.awkward_inputs import (
    BASE_LOCATION,
    ON_EQUATOR,
    REMOTE,
    make_flat,
    make_point,
)
from tests.support import to_sorted_tuples, write_inputs


def test_landmark_exact_match(spark, awkward_input):
    matches_df = scans.landmark_exact_match(spark, awkward_input)
    assert to_sorted_tuples(matches_df.dropna(subset="page_num")) == [
        ("1+ELM+ST", 1, 2, *REMOTE),
        ("CAFÉ+ROW", 3, 2, *ON_EQUATOR),
        ("CENTRAL+BOURSE+MRT+Station", 1, 1, 1.28, 103.85),
    ]
    search_terms = {term for (term,) in to_sorted_tuples(matches_df, "search_val")}
    assert "BEYOND" in search_terms and "NO+FIRST+PAGE" not in search_terms


def test_supermarket_refresh_merge(spark, awkward_input):
    assert to_sorted_tuples(loads.supermarket_refresh_merge(spark, awkward_input)) == [
        (None, "2 ELM ST S(000001)", "Same code", *BASE_LOCATION, "inserted"),
        (None, "A B)", "Short", *REMOTE, "inserted"),
        (17, "1 ELM ST S(000001)", None, *BASE_LOCATION, "updated"),
        (18, None, "No address", *make_point(BASE_LOCATION, 0.7).values(), "kept"),
    ]


def test_orphaned_amenities(spark, awkward_input):
    expected = [(14, "school", None, 15), (18, "supermarket", "No address", 15)]
    assert to_sorted_tuples(audits.orphan_pair_audit(spark, awkward_input)) == expected


def test_sales_missed_by_live_loads(spark, awkward_input):
    assert to_sorted_tuples(
        audits.sales_missed_by_live_loads(spark, awkward_input)
    ) == [
        ("2023-12", 1, 0, 1, 0),
        ("2024-01", 1, 1, 0, 0),
        ("2024-02", 1, 0, 0, 1),
        ("2024-03", 2, 0, 1, 1),
        ("2024-04", 3, 0, 3, 0),
    ]


def test_price_by_school_programme(spark, tmp_path):
    flats = [
        make_flat(floor_area_sqm=1.0, resale_price=price)
        for price in (1.0, 2.0, 3.0, 4.0, 100.0, None)
    ]
    near_school = {
        "kind": "school",
        "sap_ind": "Yes",
        "autonomous_ind": "Yes",
    } | make_point(BASE_LOCATION, 0.5)
    far_school = {
        "kind": "school",
        "sap_ind": "Yes",
        "autonomous_ind": "No",
        "gifted_ind": "No",
    } | make_point(BASE_LOCATION, 1.5)
    input_dir = write_inputs(
        tmp_path, {"flats": flats, "amenities": [near_school, far_school]}
    )
    assert to_sorted_tuples(reports.price_by_school_programme(spark, input_dir)) == [
        ("autonomous_ind", "Yes", 5, 2, 3, 4, 1, 4, 1),
        ("gifted_ind", "No", 5, 2, 3, 4, 1, 4, 1),
        ("sap_ind", "Yes", 10, 2, 3, 4, 1, 4, 2),
    ]
