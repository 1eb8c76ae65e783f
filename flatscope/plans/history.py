"""Bootstrap a warehouse from historical sales and amenities.

Each table is populated only if it does not exist yet, so these steps are safe to call before every run.
"""

from collections.abc import Callable, Iterable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flatscope.functions.parsing import format_month
from flatscope.operators.sizing import repartition_small_input
from flatscope.session import run_concurrently
from flatscope.sources.inputs import Inputs
from flatscope.storage.warehouse import AMENITY_TABLES, Warehouse

SALE_HISTORY_TABLES = ("stg_resale_prices", "int_resale_prices")
_KIND_BY_TABLE = {
    name: kind
    for kind, tables in AMENITY_TABLES.items()
    for name in (tables.staged, tables.located)
}
AMENITY_HISTORY_TABLES = tuple(_KIND_BY_TABLE)
ALL_HISTORY_TABLES = SALE_HISTORY_TABLES + AMENITY_HISTORY_TABLES


def import_history(
    inputs: Inputs,
    warehouse: Warehouse,
    table_names: Iterable[str] = ALL_HISTORY_TABLES,
) -> None:
    """Populate missing tables from the landed ``flats`` and ``amenities``, if present, preserving their IDs."""
    tasks: list[Callable[[], None]] = []
    for name in table_names:
        source, import_fn = (
            ("flats", _import_sales)
            if name in SALE_HISTORY_TABLES
            else ("amenities", _import_amenities)
        )
        if not warehouse.table(name).exists() and inputs.has(source):
            tasks.append(partial(import_fn, inputs.read(source), warehouse, name))
    run_concurrently(warehouse.spark, tasks)


def _import_sales(flats: DataFrame, warehouse: Warehouse, name: str) -> None:
    max_flat_id = flats.agg(F.max("flat_id")).first()[0]
    if name == "stg_resale_prices":
        staging_columns = {
            "sale_id": F.col("flat_id"),
            "transaction_month": format_month(F.col("transaction_month")),
        }
        sales = flats.withColumns(staging_columns)
    else:
        sales = repartition_small_input(flats, "flat_id")
    warehouse.table(name).append(sales, max_flat_id)


def _import_amenities(amenities: DataFrame, warehouse: Warehouse, name: str) -> None:
    warehouse.table(name).append(amenities.where(F.col("kind") == _KIND_BY_TABLE[name]))
