"""Test column expressions against known values and plain Python reference implementations."""

import math
from datetime import date

import numpy as np
import pytest
from pyspark.sql import Column
from pyspark.sql import functions as F

from flatscope.functions import draws, housing, parsing, text
from flatscope.functions.geo import WGS84, Point, haversine_km, short_geodesic_km
from flatscope.functions.geodesic import geodesic_km
from flatscope.functions.markup import data_cells, parse_html_table
from flatscope.functions.projection import grid_to_degrees
from flatscope.session import create_local_df


def evaluate(spark, expression: Column, schema: str, rows: list[tuple]) -> list:
    return [
        row[0]
        for row in create_local_df(spark, rows, schema).select(expression).collect()
    ]


def assert_maps(spark, function, expected: dict) -> None:
    results = evaluate(
        spark,
        function(F.col("given")),
        "given string",
        [(value,) for value in expected],
    )
    assert dict(zip(expected, results, strict=True)) == expected


def test_finite_number(spark):
    numbers = {"412000": 412000.0, "-1.5": -1.5, ".5": 0.5, "7.": 7.0, "+1e3": 1000.0}
    invalid = [
        "412,000",
        "NIL",
        "",
        "NaN",
        "Infinity",
        "1e999",
        "1d",
        "0x10",
        "١٢",
        None,
    ]
    assert_maps(spark, parsing.finite_number, numbers | dict.fromkeys(invalid))


def test_is_month(spark):
    invalid = [
        "2024-13",
        "2024-00",
        "2024-1",
        "2024-01 ",
        "2024-01\n",
        "2024-01-01",
        "２０２４-01",
        "",
        None,
    ]
    assert_maps(
        spark,
        parsing.is_month,
        {"2024-01": True, "2024-12": True} | dict.fromkeys(invalid, False),
    )


def test_named_month(spark):
    months = {"2024 Jan": date(2024, 1, 1), "1999 DEC": date(1999, 12, 1)}
    assert_maps(
        spark,
        parsing.named_month,
        months | dict.fromkeys(["2024 January", "2024 1H", "2024  Jan", None]),
    )


def test_written_date(spark):
    dates = {"9 March 1994": date(1994, 3, 9), "29 February 2020": date(2020, 2, 29)}
    invalid = [
        "31 February 2020",
        "March 1994",
        "Mid-2027",
        "9 Mar 1994",
        "9 March 94",
        None,
    ]
    assert_maps(spark, parsing.written_date, dates | dict.fromkeys(invalid))


def test_title_case_capitalizes_after_any_non_letter(spark):
    samples = [
        "TYPE S1S2",
        "SKY-LOFT B2X",
        "RÉSIDENCE D'ÉTÉ",
        " TWO  SPACES ",
        "3GEN",
        "A_B\nC",
        "",
    ]
    assert_maps(
        spark,
        text.title_case,
        {sample: sample.title() for sample in samples} | {None: None},
    )


def test_sentence_case(spark):
    assert_maps(
        spark, text.sentence_case, {"floor_area_sqm": "Floor area sqm", "x": "X"}
    )


def test_standard_model(spark):
    models = {
        "dbss": "Special",
        "Model A2": "Model A",
        "3Gen": "Multi Generation",
        "DBSS ": "Dbss ",
        None: None,
    }
    assert_maps(spark, housing.standard_model, models)


def test_trailing_postal_code(spark):
    addresses = ["1 ELM ST S(012345)", "1 ELM ST S(012345) ", "1234567", "ÉÉ)", "A", ""]
    assert_maps(
        spark,
        housing.trailing_postal_code,
        {address: address[-7:-1] for address in addresses},
    )


def test_remaining_lease_is_parsed_or_imputed(spark):
    imputed = 99 - (30 * 12 + 6) / 12
    leases = {
        "61 years 04 months": 61 + 4 / 12,
        "61 years 6 months 3 days": 61.5,
        "61": 61,
        "4 months": 4,
        "61.5 years": imputed,
        "61years": imputed,
        None: imputed,
    }
    rows = [(lease, "1990", date(2020, 7, 1)) for lease in leases] + [
        (None, "n/a", date(2020, 7, 1))
    ]
    schema = (
        "remaining_lease string, lease_commence_date string, transaction_month date"
    )
    assert evaluate(spark, housing.remaining_lease_years(), schema, rows) == [
        *leases.values(),
        None,
    ]


def test_haversine(spark):
    quadrant_km = math.pi / 2 * 6371
    rows = [
        (0, 0, 0, 90),
        (0, 0, 90, 0),
        (10, 20, -10, -160),
        (1.3, 103.8, 1.3, 103.8),
        (0, 179.5, 0, -179.5),
    ]
    distance = haversine_km(*map(F.col, "abcd"))
    schema = "a double, b double, c double, d double"
    assert evaluate(spark, distance, schema, rows) == pytest.approx(
        [quadrant_km, quadrant_km, 2 * quadrant_km, 0, quadrant_km / 90]
    )
    assert evaluate(spark, distance, schema, [(0, None, 0, 0)]) == [None]


@pytest.mark.parametrize(
    "start, end, kilometres",
    [
        pytest.param((0, 0), (90, 0), 10001.965729, id="quarter meridian"),
        pytest.param((0, 0), (0, 90), math.pi / 2 * 6378.137, id="quarter equator"),
        pytest.param((0, 0), (0, 180), 20003.931459, id="antipodes"),
        pytest.param(
            (-30, 0), (29.9, 179.8), 19989.832828, id="nearly antipodes (Karney, 2013)"
        ),
        pytest.param((1.3, 103.8), (1.3, 103.8), 0, id="same point"),
    ],
)
def test_geodesic_matches_published_distances(spark, start, end, kilometres):
    distance = geodesic_km(F.col("a"), F.col("b"), Point(*end))
    actual = evaluate(spark, distance, "a double, b double", [start, (None, 1)])
    assert actual == [pytest.approx(kilometres, abs=1e-6), None]


def test_short_geodesic_is_accurate_to_one_millimetre(spark):
    rng = np.random.default_rng(1)
    for latitude in (0.0, 1.3, 45.0, -70.0, 88.5):
        start = WGS84.position(F.col("a"), F.col("b"))
        approx_km = short_geodesic_km(
            start, WGS84.position(F.lit(latitude), F.lit(179.5))
        )
        error = approx_km - geodesic_km(F.col("a"), F.col("b"), Point(latitude, 179.5))
        points = (rng.uniform(-1.25, 1.25, (200, 2)) + (latitude, 179.5)).tolist()
        assert np.abs(evaluate(spark, error, "a double, b double", points)).max() < 1e-6


def project_to_grid(latitude: float, longitude: float) -> tuple[float, float]:
    """Project to grid coordinates using Redfearn's series, integrating the meridian arc numerically."""
    a = 6378137.0
    e2 = WGS84.flattening * (2 - WGS84.flattening)
    phi = math.radians(latitude)
    origin_phi = math.radians(1 + 22 / 60)
    latitudes = np.linspace(origin_phi, phi, 10_001)
    meridian_arc = np.trapezoid(
        a * (1 - e2) / (1 - e2 * np.sin(latitudes) ** 2) ** 1.5, latitudes
    )
    normal_radius = a / math.sqrt(1 - e2 * math.sin(phi) ** 2)
    t = math.tan(phi) ** 2
    c = e2 / (1 - e2) * math.cos(phi) ** 2
    w = math.radians(longitude - (103 + 50 / 60)) * math.cos(phi)
    easting = normal_radius * (w + (1 - t + c) * w**3 / 6 + (5 - 18 * t) * w**5 / 120)
    northing = meridian_arc + normal_radius * math.tan(phi) * (
        w**2 / 2 + (5 - t + 9 * c) * w**4 / 24
    )
    return 28001.642 + easting, 38744.572 + northing


def test_grid_to_degrees_inverts_forward_projection(spark):
    points = [
        (1 + 22 / 60, 103 + 50 / 60),
        (1.25, 103.62),
        (1.47, 104.05),
        (-0.8, 102.9),
    ]
    degrees = F.array(*grid_to_degrees(F.col("x"), F.col("y")))
    actual = evaluate(
        spark,
        degrees,
        "x double, y double",
        [project_to_grid(*point) for point in points],
    )
    np.testing.assert_allclose(actual, points, rtol=0, atol=1e-9)


def test_parse_html_table_expands_spans_and_selects_first_matching_table(spark):
    page = """
        <table class="unsortable"><tr><td>other</td></tr></table>
        <TABLE class='wide sortable'>
          <tr><th rowspan=2>a</th><th colspan="2"> b &amp; <i>c</i> </th></tr>
          <tr><td rowspan="9">d<td colspan="x">e<table><tr><td>f</td></tr></table>
          <tr><td>g</td></tr>
        </TABLE>
        <table class="sortable"><tr><td>later</td></tr></table>"""
    expected = {
        page: [["a", "b & c", "b & c"], ["a", "d", "ef"], ["g", "d"]],
        "<p>none</p>": [],
        "<![oops": [],
        None: [],
    }
    assert_maps(spark, lambda html: parse_html_table(html, "sortable"), expected)


def test_cells_after_malformed_section_are_parsed(spark):
    # The malformed markup is synthetic.
    page = "<table class=sortable><tr><td>a</td></tr><![x y]><tr><td>b</td></tr><![><![if><tr><td>c</td></tr></table>"
    assert_maps(
        spark,
        lambda html: parse_html_table(html, "sortable"),
        {page: [["a"], ["b"], ["c"]]},
    )
    assert_maps(spark, data_cells, {page: ["a", "b", "c"]})


def test_data_cells(spark):
    cells = {
        "<th>h</th><td> <b>a</b>&#39;s</td><td></td>": [" a's", ""],
        "<td>a<td>b": ["a", "b"],
        None: [],
    }
    assert_maps(spark, data_cells, cells)


def test_bootstrap_counts_are_poisson_and_depend_only_on_id_and_seed(spark):
    def sample_counts(partitions: int, seed: int) -> np.ndarray:
        df = (
            spark.range(50_000)
            .repartition(partitions)
            .withColumn("draw", draws.uniform("id", seed=seed))
        )
        counts_df = df.select(
            "id",
            draws.bootstrap_count("draw").alias("times"),
            draws.is_out_of_bag(F.col("draw")),
        )
        _, counts, out_of_bag = counts_df.orderBy("id").toPandas().to_numpy(int).T
        assert ((counts == 0) == out_of_bag).all()
        return counts

    counts = sample_counts(partitions=1, seed=0)
    expected = [math.exp(-1) / math.factorial(count) for count in range(4)]
    assert np.bincount(counts)[:4] / len(counts) == pytest.approx(expected, abs=0.01)
    assert (counts == sample_counts(partitions=7, seed=0)).all()
    assert abs(np.corrcoef(counts, sample_counts(partitions=1, seed=1))[0, 1]) < 0.02
