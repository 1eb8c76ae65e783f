"""Storage for trained models, keyed by name and version."""

from typing import Protocol, Self, TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flatscope.storage.table import Table
from flatscope.storage.versions import latest_version, publish, list_published_versions

_METRICS_SCHEMA = (
    "version int, metric string, value double, n_rows bigint, n_test bigint"
)


class NoTrainingRowsError(ValueError):
    """The training set is empty."""

    def __str__(self) -> str:
        return "No training row has a positive real price and every feature. Has the warehouse been enriched?"


class StorableModel(Protocol):
    """A model or related artifact that can be saved to a new folder and loaded from it."""

    def save(self, spark: SparkSession, folder: str) -> None: ...

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self: ...


Model = TypeVar("Model", bound=StorableModel)


class ModelStore:
    """A folder of versioned models. Versions start at 1, and older versions remain loadable."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def save(self, name: str, *artifacts: StorableModel) -> int:
        """Atomically save a model and its artifacts as the next version of ``name``, and return the version number."""

        def write_artifacts(path: str) -> None:
            for artifact in artifacts:
                artifact.save(self.spark, path)

        return publish(self.spark, f"{self.folder}/{name}", write_artifacts).number

    def record_metrics(
        self, name: str, version: int, metrics_df: DataFrame
    ) -> DataFrame:
        """Append a version's metrics to the metrics table, and return them as stored."""
        return self._metrics(name).append(
            metrics_df.withColumn("version", F.lit(version))
        )

    def metrics(self, name: str) -> DataFrame:
        """Return the recorded metrics of all versions."""
        return self._metrics(name).read()

    def latest_version(self, name: str) -> int:
        return latest_version(self.spark, f"{self.folder}/{name}").number

    def load(
        self, name: str, model_type: type[Model], version: int | None = None
    ) -> Model:
        """Load the ``model_type`` artifact from the given version, which defaults to the latest."""
        paths = {
            saved.number: saved.path
            for saved in list_published_versions(self.spark, f"{self.folder}/{name}")
        }
        version = self.latest_version(name) if version is None else version
        if version not in paths:
            raise FileNotFoundError(
                f"{self.folder} has no version {version} of {name}."
            )
        return model_type.load(self.spark, paths[version])

    def _metrics(self, name: str) -> Table:
        return Table(self.spark, f"{self.folder}/{name}/metrics", _METRICS_SCHEMA)
