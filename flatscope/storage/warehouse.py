"""Access to the staging and warehouse tables under a common root folder."""

from collections.abc import Iterable
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from flatscope.operators.columns import labelled
from flatscope.schemas import CORE_SCHEMAS, COUNT_COLUMNS, AUXILIARY_SCHEMAS
from flatscope.session import run_concurrently
from flatscope.storage.table import Table


class AmenityTables(NamedTuple):
    """Names of the staging, geocoded and flat-amenity pair tables for one amenity kind."""

    staged: str
    located: str
    pairs: str


AMENITY_TABLES = {
    "mrt": AmenityTables("stg_mrts", "int_mrts", "int_nearest_mrts"),
    "school": AmenityTables(
        "stg_pri_schools", "int_pri_schools", "int_nearest_pri_schools"
    ),
    "park": AmenityTables("stg_parks", "int_parks", "int_nearest_parks"),
    "supermarket": AmenityTables(
        "stg_supermarkets", "int_supermarkets", "int_nearest_supermarkets"
    ),
}

_SCHEMAS = CORE_SCHEMAS | AUXILIARY_SCHEMAS

# A sale is settled once every derived column is either populated or impossible to compute.
_SETTLED_PREDICATES = {
    "int_resale_prices": " AND ".join(
        [
            "(real_resale_price IS NOT NULL OR resale_price IS NULL OR transaction_month IS NULL)",
            "(distance_from_cbd IS NOT NULL OR latitude IS NULL OR longitude IS NULL)",
            *(f"{column} IS NOT NULL" for column in COUNT_COLUMNS.values()),
        ]
    )
}

# Loads filter staged sales by month. Integrated sales are never filtered by month, only by ``_SETTLED_PREDICATES``.
_PARTITION_COLUMNS = {"stg_resale_prices": "transaction_month"}

# Pair tables are repetitive because all flats in a block share the same amenities and distances.
_REPETITIVE_TABLES = {tables.pairs for tables in AMENITY_TABLES.values()}


class Warehouse:
    """Stateless accessor for the warehouse tables. Everything is read from the warehouse folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def table(self, name: str) -> Table:
        layout = (
            _SETTLED_PREDICATES.get(name),
            _PARTITION_COLUMNS.get(name),
            name in _REPETITIVE_TABLES,
        )
        return Table(self.spark, f"{self.folder}/{name}", _SCHEMAS[name], *layout)

    @property
    def staged_sales(self) -> Table:
        return self.table("stg_resale_prices")

    @property
    def flats(self) -> Table:
        return self.table("int_resale_prices")

    def amenities(self, kinds: Iterable[str] = AMENITY_TABLES) -> DataFrame:
        """Union the amenity tables, adding a ``kind`` column. Ids are unique within each kind."""
        return labelled(
            "kind",
            {kind: self.table(AMENITY_TABLES[kind].located).read() for kind in kinds},
        )

    def pairs(self, kinds: Iterable[str] = AMENITY_TABLES) -> DataFrame:
        """Union the flat-amenity pair tables, adding a ``kind`` column."""
        return labelled(
            "kind",
            {kind: self.table(AMENITY_TABLES[kind].pairs).read() for kind in kinds},
        )

    def compact(self) -> None:
        """Compact the tables into evenly sized files, excluding staged sales that are still awaiting geocoding."""
        max_processed_ids = {"stg_resale_prices": self.flats.last_id() or 0}
        run_concurrently(
            self.spark,
            [
                partial(self.table(name).compact, max_processed_ids.get(name))
                for name in _SCHEMAS
            ],
        )

    def superseded(self) -> list[str]:
        """List the folders, across all tables, that new reads no longer use."""
        return [folder for name in _SCHEMAS for folder in self.table(name).superseded()]
