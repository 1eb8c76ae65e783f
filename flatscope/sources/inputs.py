"""Readers that apply the declared schemas to the landed Parquet tables, and the lookups derived from them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DataType, StructType, TimestampNTZType, TimestampType

from flatscope.functions.geo import Point
from flatscope.operators.columns import nan_to_null
from flatscope.schemas import INPUT_SCHEMAS
from flatscope.sources import amenity_files, catalog, cpi, geocoder
from flatscope.storage import files


class SchemaMismatch(ValueError):
    """Raised when a declared column is missing from a landed table or has an incompatible type."""


class Inputs:
    """A folder with one ``<name>.parquet`` file or directory per landed table."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def has(self, name: str) -> bool:
        """Return whether the table exists in the input folder."""
        return bool(files.glob(self.spark, self._path(name)))

    def read(self, name: str) -> DataFrame:
        """Read the table, converting NaN to null."""
        return nan_to_null(
            self.spark.read.schema(INPUT_SCHEMAS[name]).parquet(self._path(name))
        )

    def read_checked(self, name: str) -> DataFrame:
        """Validate the schema, then read the table. Loads use this to avoid storing a renamed column as nulls."""
        self.check(name)
        return self.read(name)

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read the table's files as a stream, in arrival order."""
        reader = self.spark.readStream.schema(INPUT_SCHEMAS[name])
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # The file source only accepts a single file if its path is a glob pattern.
        return nan_to_null(reader.parquet(f"{self.folder}/{{{name}}}.parquet"))

    def check(self, name: str) -> None:
        """Raise ``SchemaMismatch`` if a declared column is missing or has the wrong type. Extra columns are allowed."""
        actual_types = {
            field.name: field.dataType
            for field in self.spark.read.parquet(self._path(name)).schema
        }
        errors = [
            f"{field.name} should be {field.dataType.simpleString()} but is "
            + (
                actual_types[field.name].simpleString()
                if field.name in actual_types
                else "missing"
            )
            for field in StructType.fromDDL(INPUT_SCHEMAS[name])
            if not _is_compatible_type(actual_types.get(field.name), field.dataType)
        ]
        if errors:
            raise SchemaMismatch(f"{name}: {'; '.join(errors)}")

    def datasets(self) -> DataFrame:
        """Return the sales datasets listed in the catalog."""
        return catalog.parse_datasets(self.read("catalog_responses"))

    def index(self) -> DataFrame:
        """Return the latest release of the consumer price index."""
        return cpi.get_latest_index(self.read("cpi_responses"))

    def hits(self) -> DataFrame:
        """Return the geocoded location for every stored search."""
        return geocoder.get_first_hits(self.read("geocoder_responses"))

    def request_hits(self) -> DataFrame:
        """Return ``hits`` filtered to the addresses in the valuation requests."""
        requests = self.read("valuation_requests")
        return geocoder.get_hits_for_rows(
            requests, requests.address, self.read("geocoder_responses")
        )

    def landmark(self) -> Point:
        """Return the coordinates of the central business district."""
        return geocoder.locate_landmark(self.read("geocoder_responses"))

    def valuation_amenities(self) -> DataFrame:
        """Read the six amenity kinds used in valuations from ``amenities``, falling back to the coordinate files."""
        if self.has("amenities"):
            return self.read("amenities")
        return (
            amenity_files.read_coordinate_files(self.read("amenity_files"))
            .drop("file_id")
            .distinct()
        )

    def _path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"


def _is_compatible_type(actual: DataType | None, expected: DataType) -> bool:
    return actual == expected or (actual, expected) == (
        TimestampType(),
        TimestampNTZType(),
    )
