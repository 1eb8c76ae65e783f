"""Histograms, density grids, top/bottom-N rankings and standardisation."""

from collections.abc import Iterable, Sequence
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flatscope.operators.columns import union_by_name


class _EqualWidthBins(NamedTuple):
    """Equal-width bins from the minimum to the maximum value. The last bin includes the maximum."""

    low: float
    span: float
    n: int

    @classmethod
    def between(cls, low: float | None, high: float | None, n_bins: int) -> Self:
        """Create bins from ``low`` to ``high``, padding the range by 0.5 on each side if they are equal."""
        return (
            cls((low or 0.0) - 0.5, 1.0, n_bins)
            if low == high
            else cls(low, high - low, n_bins)
        )

    def place_of(self, value: Column) -> Column:
        return F.least(
            F.floor(self.n * (value - self.low) / self.span), F.lit(self.n - 1)
        ).cast("int")

    def value_at(self, bin_index: Column) -> Column:
        return self.low + bin_index * self.span / self.n


def compute_histogram(df: DataFrame, column: str, n_bins: int) -> DataFrame:
    """Count non-null values in equal-width bins, including empty bins. Returns no rows if there are no values."""
    values = df.select(F.col(column).alias("value")).where(F.col("value").isNotNull())
    low, high = values.agg(F.min("value"), F.max("value")).first()
    bins = _EqualWidthBins.between(low, high, n_bins)
    bin_index = F.col("bin")
    all_bins = df.sparkSession.range(
        0, 0 if low is None else n_bins, numPartitions=1
    ).selectExpr("int(id) AS bin")
    return (
        union_by_name(
            [values.withColumn("bin", bins.place_of(F.col("value"))), all_bins]
        )
        .groupBy(bin_index)
        .agg(F.count("value").alias("n"))
        .select(
            bin_index,
            bins.value_at(bin_index).alias("bin_low"),
            bins.value_at(bin_index + 1).alias("bin_high"),
            "n",
        )
    )


def compute_density_grid(points: DataFrame, x: str, y: str, n_bins: int) -> DataFrame:
    """Compute a 2D histogram for large scatter plots, returning the centre and count of each non-empty cell."""
    points = points.dropna(subset=[x, y])
    extent = points.agg(F.min(x), F.max(x), F.min(y), F.max(y)).first()
    x_bins = _EqualWidthBins.between(*extent[:2], n_bins)
    y_bins = _EqualWidthBins.between(*extent[2:], n_bins)
    return points.groupBy(
        x_bins.place_of(F.col(x)).alias("x_bin"),
        y_bins.place_of(F.col(y)).alias("y_bin"),
    ).agg(
        x_bins.value_at(F.col("x_bin") + 0.5).alias(x),
        y_bins.value_at(F.col("y_bin") + 0.5).alias(y),
        F.count("*").alias("n"),
    )


def compute_square_grid(points: DataFrame, x: str, y: str, n_bins: int) -> DataFrame:
    """Compute a dense 2D histogram whose axes share one range. Returns no rows if there are no points.

    Each cell has ``<axis>_bin`` and the lower edge ``<axis>_low`` for both axes, plus ``bin_width`` and ``n``.
    """
    points = points.dropna(subset=[x, y])
    low, high = points.agg(F.min(F.least(x, y)), F.max(F.greatest(x, y))).first()
    bins = _EqualWidthBins.between(low, high, n_bins)
    bin_columns = [f"{x}_bin", f"{y}_bin"]
    cell_ids = points.sparkSession.range(
        0, 0 if low is None else n_bins**2, numPartitions=1
    )
    all_cells = cell_ids.selectExpr(
        f"int(id div {n_bins})", f"int(id % {n_bins})"
    ).toDF(*bin_columns)
    binned = points.select(bins.place_of(F.col(x)), bins.place_of(F.col(y)), x).toDF(
        *bin_columns, "point"
    )
    return (
        union_by_name([binned, all_cells])
        .groupBy(*bin_columns)
        .agg(
            *(
                bins.value_at(F.col(f"{axis}_bin")).alias(f"{axis}_low")
                for axis in (x, y)
            ),
            F.lit(bins.span / n_bins).alias("bin_width"),
            F.count("point").alias("n"),
        )
    )


def rank_top_and_bottom(
    df: DataFrame, score_column: str, tiebreaker: str, places: int, decimals: int = 6
) -> DataFrame:
    """Return the top and bottom ``places`` rows by score, labelled by ``side`` and ranked from 1 at each extreme.

    Scores are compared after rounding to ``decimals``, so floating-point summation order cannot break a tie.
    """
    rankings = []
    for side, sign in (("top", -1), ("bottom", 1)):
        sort_keys = [
            (sign * F.round(score_column, decimals)).alias("order"),
            F.col(tiebreaker),
        ]
        entry = F.struct(*sort_keys, F.struct(*df.columns).alias("row"))
        ranked = (
            df.orderBy(*sort_keys)
            .limit(places)
            .agg(F.sort_array(F.collect_list(entry)).alias("entries"))
            .select(F.posexplode("entries").alias("place", "entry"))
        )
        rankings.append(
            ranked.select(
                F.lit(side).alias("side"),
                (F.col("place") + 1).alias("rank"),
                "entry.row.*",
            )
        )
    return union_by_name(rankings)


class ScalingParams(NamedTuple):
    """Standardisation parameters for one feature. ``mean`` and ``scale`` are None if it has no non-null values."""

    feature: str
    n: int
    mean: float | None
    scale: float | None


def fit_scaling_params(df: DataFrame, features: Sequence[str]) -> list[ScalingParams]:
    """Compute each feature's mean and population standard deviation in one pass. Constant features get scale 1."""
    agg_exprs = (
        f"struct(count({f}), avg(double({f})), if(min({f}) = max({f}), 1D, stddev_pop({f}))) AS {f}"
        for f in features
    )
    stats = df.selectExpr(*agg_exprs).first()
    return [ScalingParams(feature, *stats[feature]) for feature in features]


def standardise(df: DataFrame, scaling_params: Iterable[ScalingParams]) -> DataFrame:
    """Replace each feature with (value - mean) / scale, preserving nulls."""
    return df.withColumns(
        {
            params.feature: (F.col(params.feature).cast("double") - params.mean)
            / params.scale
            for params in scaling_params
        }
    )
