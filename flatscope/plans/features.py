"""Clean sales for analysis and encode them as features for the price models."""

import json
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flatscope.functions import housing
from flatscope.functions.draws import uniform
from flatscope.functions.text import indicator_columns
from flatscope.operators.ranking import with_category_code
from flatscope.operators.summaries import ScalingParams, fit_scaling_params, standardise
from flatscope.schemas import COUNT_COLUMNS, LOCATION_COLUMNS
from flatscope.storage import files
from flatscope.storage.scratch import materialize

LABEL = "real_resale_price"
TEST_FRACTION = 0.1
SEED = 0

# Flat types with too few sales to train on.
RARE_FLAT_TYPES = ["1 ROOM", "MULTI GENERATION", "MULTI-GENERATION"]

# One indicator column per normalised flat model; "Standard" is the reference category and has none.
MODEL_INDICATORS = {
    "model_apartment": ["Apartment"],
    "model_maisonette": ["Maisonette"],
    "model_model_a": ["Model A"],
    "model_multi_generation": ["Multi Generation"],
    "model_new_generation": ["New Generation"],
    "model_special": ["Special", "Type S1S2"],
}

SCALED_FEATURES = ["floor_area_sqm", "lease_epoch", *COUNT_COLUMNS.values()]
PRICE_FEATURES = [
    *SCALED_FEATURES,
    "storey_code",
    "flat_type_code",
    "remaining_lease",
    *LOCATION_COLUMNS,
    "distance_from_cbd",
    *MODEL_INDICATORS,
]

_MATRIX_COLUMNS = ["flat_id", "transaction_month", "town", LABEL, *PRICE_FEATURES]
_SECONDS_PER_DAY = 86_400


class FeatureEncoding(NamedTuple):
    """Fitted storey categories and scaling parameters, saved with every price model."""

    storeys: DataFrame
    scalings: list[ScalingParams]

    def matrix(self, enriched_flats: DataFrame) -> DataFrame:
        """Build a feature matrix using this fitted encoding. Unseen storey ranges are encoded as -1."""
        return self._finish(_encode_rows(enriched_flats))

    def save(self, spark: SparkSession, path: str) -> None:
        self.storeys.write.parquet(f"{path}/storeys")
        files.create_file(
            spark,
            f"{path}/scalings.json",
            json.dumps([params._asdict() for params in self.scalings]),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        scalings = json.loads(files.read_file(spark, f"{path}/scalings.json"))
        storeys = spark.read.schema("storey_range string").parquet(f"{path}/storeys")
        return cls(storeys, [ScalingParams(**params) for params in scalings])

    def _finish(self, encoded: DataFrame) -> DataFrame:
        labelled = encoded.where(F.col("is_common") & F.col(LABEL).isNotNull())
        indexed = with_category_code(
            labelled, "storey_range", "storey_code", self.storeys
        )
        return standardise(indexed, self.scalings).select(*_MATRIX_COLUMNS)


class ModelDataset(NamedTuple):
    """Training and test examples for the price models, with their feature encoding."""

    rows: DataFrame
    encoding: FeatureEncoding

    @classmethod
    def of(cls, enriched_flats: DataFrame) -> Self:
        encoding, matrix = _fit_encoding(enriched_flats)
        return cls(prepare_examples(matrix, PRICE_FEATURES), encoding)

    def where(self, condition: Column) -> Self:
        return self._replace(rows=self.rows.where(condition))

    def for_training(self) -> Self:
        """Return the training split."""
        return self.where(~F.col("is_test"))


def count_flat_model_variants(flats: DataFrame) -> DataFrame:
    """Count flats per raw ``flat_model`` value, alongside the ``standard_model`` it maps to."""
    variants = flats.where(F.col("flat_model").isNotNull()).groupBy("flat_model")
    return variants.agg(
        housing.standard_model(F.col("flat_model")).alias("standard_model"),
        F.count("*").alias("n"),
    )


def clean_flats(flats: DataFrame) -> DataFrame:
    """Add the unit price, normalise the flat model, and parse the lease start and remaining lease.

    Steps with missing input columns are skipped, so ``flats`` can be any projection of the sales.
    """
    lease_start = F.make_date(housing.lease_year(), F.lit(1), F.lit(1))
    lease_columns = {"remaining_lease", "lease_commence_date", "transaction_month"}
    steps = [
        ("price_per_sqm", housing.unit_price(), {"resale_price", "floor_area_sqm"}),
        ("flat_model", housing.standard_model(F.col("flat_model")), {"flat_model"}),
        ("lease_commence_date", lease_start, {"lease_commence_date"}),
        ("remaining_lease", housing.remaining_lease_years(), lease_columns),
    ]
    return flats.withColumns(
        {
            name: expr
            for name, expr, required in steps
            if required.issubset(flats.columns)
        }
    )


def encode_flats(flats: DataFrame) -> DataFrame:
    """Clean the flats, drop rare flat types and encode categorical columns as numbers.

    Storey ranges are ranked across all flats, so dropping the rare types does not change any code.
    """
    return with_category_code(
        _encode_rows(flats).where("is_common"),
        "storey_range",
        "storey_code",
        categories=flats,
    )


def fit_scaler(flats_with_counts: DataFrame) -> list[ScalingParams]:
    """Fit the mean and scale of the continuous features on common flat types, including rows without a price."""
    return fit_scaling_params(
        _encode_rows(flats_with_counts).where("is_common"), SCALED_FEATURES
    )


def build_feature_matrix(enriched_flats: DataFrame) -> DataFrame:
    """Return the ID, month, town, label and 18 features of every encoded flat that has a real price."""
    return _fit_encoding(enriched_flats)[1]


def is_test() -> Column:
    """Flag the 10% test split. Assignment depends only on ``flat_id``, so it is stable as the table grows."""
    return uniform("flat_id", seed=SEED) < TEST_FRACTION


def prepare_examples(df: DataFrame, feature_columns: list[str]) -> DataFrame:
    """Keep rows with no missing features and a positive price, and add the ``is_test`` flag."""
    return (
        df.dropna(subset=feature_columns)
        .where(F.col(LABEL) > 0)
        .withColumn("is_test", is_test())
    )


def _fit_encoding(enriched_flats: DataFrame) -> tuple[FeatureEncoding, DataFrame]:
    """Fit the encoding and build the feature matrix with a single scan of the input."""
    base_columns = [column for column in _MATRIX_COLUMNS if column != "storey_code"]
    encoded = materialize(
        _encode_rows(enriched_flats).select(*base_columns, "storey_range", "is_common")
    )
    storeys = materialize(encoded.select("storey_range").distinct())
    encoding = FeatureEncoding(
        storeys, fit_scaling_params(encoded.where("is_common"), SCALED_FEATURES)
    )
    return encoding, encoding._finish(encoded)


def _encode_rows(flats: DataFrame) -> DataFrame:
    return clean_flats(flats).withColumns(
        {
            "is_common": F.col("flat_type").isNull()
            | ~F.col("flat_type").isin(RARE_FLAT_TYPES),
            "flat_type_code": housing.flat_type_code(),
            "lease_epoch": F.unix_date("lease_commence_date").cast("long")
            * _SECONDS_PER_DAY,
            **indicator_columns(F.col("flat_model"), MODEL_INDICATORS),
        }
    )
