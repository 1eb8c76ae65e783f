"""Parser for the open-data catalogue, which lists the datasets in the sales collection."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flatscope.sources.documents import parse_json

# The live dataset, which still receives new rows, has a name such as "..., 2017 onwards".
LIVE_DATASET_MARKER = "onwards"

_RESPONSE_SCHEMA = (
    "data struct<name string, collectionMetadata struct<childDatasets array<string>>>"
)


def parse_datasets(responses: DataFrame) -> DataFrame:
    """Return ``dataset_id``, ``name`` and ``is_live`` for each dataset listed in a collection."""
    is_collection = F.col("kind") == "collection"
    is_dataset = F.col("kind") == "dataset"
    name = F.col("document.data.name")
    child_ids = F.col("document.data.collectionMetadata.childDatasets")
    return (
        parse_json(responses, _RESPONSE_SCHEMA)
        .withColumn(
            "dataset_id",
            F.explode(
                F.when(is_collection, child_ids).otherwise(F.array("resource_id"))
            ),
        )
        .groupBy("dataset_id")
        .agg(
            F.max(F.when(is_dataset, name)).alias("name"),
            F.some(is_collection).alias("listed"),
        )
        .where(F.col("listed") & F.col("dataset_id").isNotNull())
        .select(
            "dataset_id",
            "name",
            F.coalesce(F.col("name").contains(LIVE_DATASET_MARKER), F.lit(False)).alias(
                "is_live"
            ),
        )
    )
