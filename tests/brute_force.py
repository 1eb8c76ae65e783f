"""Single-machine reference implementations, independent of the library, for results that SQL cannot express."""

import html
import re
from datetime import date, datetime

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from tests.support import RUN_DATE, run_sql, run_named_query


def predict_least_squares(
    features: pd.DataFrame, label: pd.Series, train_mask: pd.Series
) -> np.ndarray:
    """Fit least squares with an intercept on the rows in ``train_mask`` and return predictions for all rows."""
    design = np.column_stack([np.ones(len(features)), features - features.mean()])
    return design @ np.linalg.lstsq(design[train_mask], label[train_mask])[0]


def haversine_km(
    latitude: float, longitude: float, latitudes: pd.Series, longitudes: pd.Series
) -> np.ndarray:
    lat1 = np.radians(latitude)
    lat2 = np.radians(latitudes.values)
    dlon = np.radians(longitudes.values - longitude)
    haversine = (
        np.sin((lat2 - lat1) / 2) ** 2
        + np.cos(lat1) * np.cos(lat2) * np.sin(dlon / 2) ** 2
    )
    return 2 * 6371 * np.arcsin(np.sqrt(haversine))


def metrics(predictions: pd.DataFrame, n_parameters: int) -> dict[str, float]:
    observed = predictions.observed
    predicted = predictions.predicted
    n = len(predictions)
    r2 = (
        1
        - ((observed - predicted) ** 2).sum()
        / ((observed - observed.mean()) ** 2).sum()
    )
    return {
        "r2": r2,
        "adjusted_r2": 1 - (1 - r2) * (n - 1) / (n - n_parameters - 1),
        "spearman": observed.rank().corr(predicted.rank()),
        "pearson": observed.corr(predicted),
        "mae": (observed - predicted).abs().mean(),
    }


def assert_beats_floor_area_baseline(
    predictions: pd.DataFrame, input_dir: str, held_out: bool
) -> None:
    """Assert that predictions stay in the training price range and beat a floor-area linear regression on MAE."""
    pdf = predictions.merge(
        run_sql(input_dir, "SELECT flat_id, floor_area_sqm FROM flats").to_pandas()
    )
    baseline = predict_least_squares(
        pdf[["floor_area_sqm"]], pdf.observed, ~pdf.is_test
    )
    eval_mask = pdf.is_test == held_out
    train_prices = pdf.observed[~pdf.is_test]
    assert eval_mask.sum() >= 50
    assert (pdf.predicted - pdf.observed)[eval_mask].abs().mean() < (
        baseline - pdf.observed
    )[eval_mask].abs().mean()
    assert pdf.predicted.between(train_prices.min(), train_prices.max()).all()


def assert_is_bootstrap_band(band_df: DataFrame, x: np.ndarray, y: np.ndarray) -> None:
    """Check a 95% confidence band against its large-sample limit: the fit +/- 1.96 robust (HC0) standard errors."""
    point_no, grid, fitted, lower, upper = (
        band_df.orderBy("point_no").toPandas().to_numpy().T
    )
    design, grid_design = (
        np.column_stack([np.ones(len(values)), values - x.mean()])
        for values in (x, grid)
    )
    design_pinv = np.linalg.pinv(design)
    weighted = design_pinv * (y - design @ (design_pinv @ y))
    std_error = np.sqrt(
        np.einsum("ij,jk,ik->i", grid_design, weighted @ weighted.T, grid_design)
    )

    assert point_no.tolist() == list(range(100))
    np.testing.assert_allclose(grid, np.linspace(x.min(), x.max(), 100), atol=1e-9)
    np.testing.assert_allclose(fitted, grid_design @ (design_pinv @ y))
    np.testing.assert_allclose((fitted - lower) / std_error, 1.96, atol=0.6)
    np.testing.assert_allclose((upper - fitted) / std_error, 1.96, atol=0.6)


def expected_listed_stations(input_dir: str) -> list[tuple[int, int, str, date]]:
    """Return (file ID, row number, name, opening date) for each open station. Assumes only date cells span rows."""
    pages = run_sql(
        input_dir,
        "SELECT file_id, body FROM amenity_files WHERE kind = 'station_html' ORDER BY 1",
    )
    stations = []
    for page in pages.to_pylist():
        table = re.search(
            r'<table class="[^"]*\bsortable\b.*?(</table>|$)', page["body"], re.DOTALL
        )
        opening_date = None
        for row_no, row in enumerate(
            re.findall(r"<tr>.*?</tr>", table[0] if table else "", re.DOTALL)[2:], 1
        ):
            cells = [
                html.unescape(re.sub("<.*?>", "", cell))
                for cell in re.findall("<td.*?</td>", row, re.DOTALL)
            ]
            if len(cells) == 4:
                opening_date = _parse_date(re.sub(r"\[\d+\]", "", cells[3]).strip())
            if len(cells) >= 3 and opening_date and opening_date <= RUN_DATE:
                stations.append(
                    (
                        page["file_id"],
                        row_no,
                        cells[1].split("•")[0].strip(),
                        opening_date,
                    )
                )
    return stations


def expected_loaded_stations(input_dir: str) -> list[tuple]:
    """Return each station's name, opening date and coordinates, deduplicated by name keeping the first listing."""
    hits = {
        hit["search_val"]: hit
        for hit in run_named_query(input_dir, "geocoder_first_hits").to_pylist()
    }
    stations = {}
    for _, _, name, opening_date in expected_listed_stations(input_dir):
        hit = hits.get(name.replace(" ", "+"), {})
        stations.setdefault(
            name, (name, opening_date, hit.get("latitude"), hit.get("longitude"))
        )
    return sorted(stations.values())


def _parse_date(text: str) -> date | None:
    try:
        return datetime.strptime(text, "%d %B %Y").date()
    except ValueError:
        return None
