"""Predict prices for user valuation requests, using a forest trained on the same features of stored sales."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flatscope.functions.geo import has_coordinates
from flatscope.functions.housing import flat_type_code, lease_year
from flatscope.functions.text import indicator_columns, ordinal_encode
from flatscope.ml.forest import DEFAULT_FOREST, ForestModel, ForestSettings
from flatscope.ml.imported import ImportedForest
from flatscope.ml.store import ModelStore
from flatscope.operators.joins import lookup_join
from flatscope.plans.features import LABEL, prepare_examples
from flatscope.plans.surroundings import (
    AMENITY_FEATURES,
    geocode_requests,
    with_proximity_features,
)
from flatscope.plans.training import filter_training_rows
from flatscope.schemas import LOCATION_COLUMNS
from flatscope.storage.scratch import materialize

Forest = ForestModel | ImportedForest

VALUATION_MODEL = "valuation"

STOREY_BANDS = [f"{lowest:02d} TO {lowest + 2:02d}" for lowest in range(1, 50, 3)]

# The central region and the standard flat models are the reference categories and have no indicator.
REGION_INDICATORS = {
    "region_east": ["East"],
    "region_north": ["North"],
    "region_north_east": ["North East"],
    "region_west": ["West"],
}

# The flat models that the request form offers, grouped by the indicator they set.
MODEL_INDICATORS = {
    "model_apartment": ["Apartment", "Premium Apartment"],
    "model_maisonette": ["Executive Maisonette", "Maisonette"],
    "model_model_a": ["Model A", "Model A2", "Simplified"],
    "model_new_generation": ["New Generation"],
    "model_special": ["Adjoined flat", "DBSS", "Special", "Terrace", "Type S1S2"],
}

FLAT_FEATURES = [
    "flat_type_code",
    "storey_code",
    "floor_area_sqm",
    "lease_commence_date",
]
INDICATOR_FEATURES = [*REGION_INDICATORS, *MODEL_INDICATORS]
VALUATION_FEATURES = [
    *FLAT_FEATURES,
    *AMENITY_FEATURES,
    "centre_dist",
    *INDICATOR_FEATURES,
]


def encode_description(
    flats: DataFrame, town_regions: DataFrame, any_case: bool = False
) -> DataFrame:
    """Encode flat type, storey, region and flat model as numeric features. An unknown type or storey is null."""
    flat_model, model_groups = F.col("flat_model"), MODEL_INDICATORS
    if any_case:
        flat_model = F.upper(flat_model)
        model_groups = {
            name: [member.upper() for member in members]
            for name, members in model_groups.items()
        }
    return lookup_join(flats, town_regions, ["town"]).withColumns(
        {
            "flat_type_code": flat_type_code(),
            "storey_code": ordinal_encode(F.col("storey_range"), STOREY_BANDS),
            **indicator_columns(F.col("region"), REGION_INDICATORS),
            **indicator_columns(flat_model, model_groups),
        }
    )


def request_features(
    requests: DataFrame, hits: DataFrame, amenities: DataFrame, town_regions: DataFrame
) -> DataFrame:
    """Return ``request_id``, ``is_located`` and the 26 features; proximity features are null without coordinates."""
    encoded = encode_description(geocode_requests(requests, hits), town_regions)
    encoded = materialize(
        encoded.select(
            "request_id", *LOCATION_COLUMNS, *FLAT_FEATURES, *INDICATOR_FEATURES
        )
    )
    features = with_proximity_features(encoded, amenities)
    return features.select(
        "request_id", has_coordinates().alias("is_located"), *VALUATION_FEATURES
    )


def build_sale_examples(
    deflated_flats: DataFrame, amenities: DataFrame, town_regions: DataFrame
) -> DataFrame:
    """Build examples from the stored sales that have a real price and all 26 features, with an ``is_test`` flag."""
    sales = deflated_flats.where(has_coordinates() & (F.col(LABEL) > 0)).withColumn(
        "lease_commence_date", lease_year()
    )
    encoded = encode_description(sales, town_regions, any_case=True)
    encoded = encoded.select(
        "flat_id", LABEL, *LOCATION_COLUMNS, *FLAT_FEATURES, *INDICATOR_FEATURES
    )
    return materialize(
        prepare_examples(
            with_proximity_features(encoded, amenities).drop(*LOCATION_COLUMNS),
            VALUATION_FEATURES,
        )
    )


def train_valuation_model(
    store: ModelStore, examples: DataFrame, settings: ForestSettings = DEFAULT_FOREST
) -> int:
    """Fit the forest on the training rows from ``build_sale_examples``, save it, and return its version."""
    model = ForestModel.fit(
        filter_training_rows(examples), VALUATION_FEATURES, LABEL, "flat_id", settings
    )
    return store.save(VALUATION_MODEL, model)


def price_requests(features: DataFrame, model: Forest) -> DataFrame:
    """Add ``status``, ``predicted_price`` and ``price_text`` to the output of ``request_features``.

    A request that cannot be priced is flagged ``no_location`` or ``incomplete`` instead of failing the
    run. Its null features are zero-filled so that scoring takes a single pass, and its price is null.
    """
    has_null_feature = F.greatest(*(F.isnull(feature) for feature in model.features))
    status = (
        F.when(~F.col("is_located"), "no_location")
        .when(has_null_feature, "incomplete")
        .otherwise("ok")
    )
    original_request = F.struct("request_id", *model.features)
    zero_filled = features.select(
        original_request.alias("request"), status.alias("status"), *model.features
    ).fillna(0)
    price = F.when(F.col("status") == "ok", F.col("score"))
    return model.predict(zero_filled, "score").select(
        "request.*",
        "status",
        price.alias("predicted_price"),
        F.format_number(F.floor(price), 0).alias("price_text"),
    )
