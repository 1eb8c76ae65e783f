"""Test the report, checking approximate tables against error bounds rather than exact values."""

import math

import numpy as np
import pytest

from flatscope.plans import runs
from flatscope.queries import reports
from tests import brute_force
from tests.support import run_named_query, to_sorted_tuples

RANK_ERROR = 0.005


def assert_approx_quantiles(
    estimates: list[float], values: np.ndarray, probabilities: list[float]
) -> None:
    values, last_index = np.sort(values), len(values) - 1
    assert estimates == sorted(estimates)
    for estimate, p in zip(estimates, probabilities, strict=True):
        tolerance = RANK_ERROR if 0 < p < 1 else 0
        low = values[math.floor((p - tolerance) * last_index)]
        high = values[math.ceil((p + tolerance) * last_index)]
        assert low - 1e-9 <= estimate <= high + 1e-9


def test_approx_quartiles_are_within_rank_error(spark, medium_input):
    sales_by_town = (
        run_named_query(medium_input, "stored_sales")
        .to_pandas()
        .dropna(subset="price_per_sqm")
        .groupby("town")
    )
    town_quartiles = to_sorted_tuples(
        reports.approx_town_price_quartiles(spark, medium_input)
    )
    assert {town: n for town, n, *_ in town_quartiles} == sales_by_town.size().to_dict()
    for town, _, *estimates in town_quartiles:
        assert_approx_quantiles(
            estimates,
            sales_by_town.get_group(town).price_per_sqm,
            [0, 0.25, 0.5, 0.75, 1],
        )


def test_approx_bin_edges_are_within_rank_error(spark, medium_input):
    edges = (
        reports.approx_distance_bin_edges(spark, medium_input)
        .orderBy("edge_no")
        .toPandas()
    )
    assert len(edges) == 20
    for kind, nearest in (
        run_named_query(medium_input, "nearest_amenity_in_radius")
        .to_pandas()
        .groupby("kind")
    ):
        kind_edges = edges[edges.kind == kind]
        assert set(kind_edges.n) == {len(nearest)}
        assert_approx_quantiles(
            kind_edges.edge_km.tolist(),
            nearest.distance_km,
            (kind_edges.edge_no / 9).tolist(),
        )


def test_cbd_price_bootstrap_band(spark, medium_input):
    prices = run_named_query(medium_input, "cleaned_flats").to_pandas()
    points = (
        run_named_query(medium_input, "cbd_distance_update").to_pandas().merge(prices)
    )
    x, y = points[["distance_from_cbd", "price_per_sqm"]].dropna().to_numpy().T
    brute_force.assert_is_bootstrap_band(
        reports.cbd_price_bootstrap_band(spark, medium_input), x, y
    )


def test_school_price_bootstrap_band(spark, medium_input):
    pairs = (
        run_named_query(medium_input, "amenity_price_view")
        .to_pandas()
        .query("kind == 'school'")
    )
    x, y = pairs[["distance_km", "price_per_sqm"]].dropna().to_numpy().T
    brute_force.assert_is_bootstrap_band(
        reports.school_price_bootstrap_band(spark, medium_input), x, y
    )


def test_nearest_distance_bands_match_numpy_bootstrap(spark, medium_input):
    rng = np.random.default_rng(0)
    bands = reports.nearest_distance_bootstrap_band(spark, medium_input).toPandas()
    assert len(bands) == 200
    for kind, bins in (
        run_named_query(medium_input, "nearest_distance_price_bins")
        .to_pandas()
        .groupby("kind")
    ):
        band, (x, y) = (
            bands[bands.kind == kind],
            bins[["distance_mid", "mean_price_per_sqm"]].to_numpy().T,
        )
        resamples = rng.integers(len(x), size=(4000, len(x)))
        fitted_lines = [
            np.polyval(np.polyfit(x[indices], y[indices], 1), band.distance_mid)
            for indices in resamples
        ]
        low, high = np.percentile(fitted_lines, [2.5, 97.5], axis=0)

        np.testing.assert_allclose(
            band.fitted, np.polyval(np.polyfit(x, y, 1), band.distance_mid)
        )
        assert (
            np.abs([band.band_low - low, band.band_high - high]) < 0.25 * (high - low)
        ).all()
