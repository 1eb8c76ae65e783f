"""Load landed sales into staging, then geocode the staged sales and append them to the warehouse.

Every step is idempotent: rerunning after a failure does not duplicate rows that were already written.
"""

import logging
from collections.abc import Sequence
from datetime import date, timedelta
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from flatscope.functions.geo import has_coordinates
from flatscope.functions.housing import street_address
from flatscope.functions.parsing import is_month, month_start, format_month
from flatscope.operators.columns import conform_to_schema
from flatscope.operators.joins import filter_by_keys
from flatscope.operators.merge import absent_from, first_per_new_key
from flatscope.operators.ranking import with_serial_ids
from flatscope.plans.enrichment import FillTransform
from flatscope.schemas import FIRST_SALE_MONTH, SALE_COLUMNS, SALE_KEY
from flatscope.session import run_concurrently
from flatscope.sources.geocoder import geocode, get_hits_for_rows
from flatscope.sources.resale_files import as_landed_rows
from flatscope.storage.scratch import materialize
from flatscope.storage.warehouse import Warehouse

log = logging.getLogger(__name__)

LANDED_KEY = ["month", *SALE_KEY[1:]]


class GeocodedSales(NamedTuple):
    """The sales that one geocoding batch added to the warehouse, and the percentage of the batch with no match."""

    added: DataFrame
    percent_unmatched: float | None


def filter_by_datasets(landed_rows: DataFrame, datasets: DataFrame) -> DataFrame:
    """Return the landed rows that belong to one of the ``datasets``."""
    return filter_by_keys(landed_rows, datasets, "dataset_id")


def filter_live_rows(
    landed_rows: DataFrame, datasets: DataFrame, run_date: date
) -> DataFrame:
    """Return the input of a daily load: sales in live datasets for the run month and the previous month."""
    months = [
        day.strftime("%Y-%m")
        for day in (run_date, run_date.replace(day=1) - timedelta(days=1))
    ]
    return filter_by_datasets(
        landed_rows.where(F.col("month").isin(months)), datasets.where("is_live")
    )


def classify_arrival_timing() -> Column:
    """Classify a landed row's month against the two-month daily load window as of its landing date."""
    month = F.col("month")
    landed_date = F.to_date("landed_at")
    return (
        F.when(~is_month(month), "bad_month")
        .when(month > format_month(landed_date), "future")
        .when(month < format_month(F.add_months(landed_date, -1)), "late")
        .otherwise("in_window")
    )


def get_valid_sales(landed_rows: DataFrame) -> DataFrame:
    """Return the valid landed rows from ``FIRST_SALE_MONTH`` onwards, with ``month`` renamed ``transaction_month``."""
    month = F.col("month")
    valid_rows = landed_rows.where(
        (month >= FIRST_SALE_MONTH) & is_month(month)
    ).dropna(subset=LANDED_KEY)
    return valid_rows.withColumnRenamed("month", "transaction_month")


def get_rejected_sales(landed_rows: DataFrame) -> DataFrame:
    """Each landed row with a missing key column or a malformed month, once, with the first ``reason`` found."""
    null_checks = (
        F.when(F.col(column).isNull(), f"missing {column}") for column in LANDED_KEY
    )
    reason = F.coalesce(
        *null_checks, F.when(~is_month(F.col("month")), "malformed month")
    )
    return (
        landed_rows.withColumn("reason", reason)
        .where(F.col("reason").isNotNull())
        .distinct()
    )


def stage_sales(
    warehouse: Warehouse, landed_rows: DataFrame, order_by: Sequence[str] = ("row_id",)
) -> DataFrame:
    """Quarantine invalid rows, insert new sales into staging, and return the inserted rows.

    Deduplication keeps the first row per sale key, sorted by ``order_by``. Only staged months present in
    the input are read. Each new sale takes one ``sale_id``, so a load with none leaves the table unchanged.
    """
    month = F.col("month")
    # Safe to collect: well-formed months have four-digit years, so there are at most 120,000 of them.
    min_row_id, max_row_id, months = landed_rows.agg(
        F.min("row_id"), F.max("row_id"), F.collect_set(F.when(is_month(month), month))
    ).first()
    staging = warehouse.staged_sales
    quarantine = warehouse.table("quarantined_sales")
    if min_row_id is None:
        return staging.no_rows()

    def insert_new_sales() -> DataFrame:
        existing_sales = staging.read().where(F.col("transaction_month").isin(months))
        incoming_sales = get_valid_sales(landed_rows).select(*order_by, *SALE_COLUMNS)
        new_sales = first_per_new_key(
            incoming_sales, existing_sales, SALE_KEY, order_by
        )
        previous_last_id = staging.last_id() or 0
        sales_with_ids, last_id = with_serial_ids(
            new_sales, "sale_id", previous_last_id
        )
        return (
            staging.append(sales_with_ids, last_id)
            if last_id > previous_last_id
            else staging.no_rows()
        )

    existing_rejects = quarantine.read().where(
        F.col("row_id").between(min_row_id, max_row_id)
    )
    new_rejects = absent_from(
        get_rejected_sales(landed_rows), existing_rejects, ["dataset_id", "row_id"]
    )
    inserted, _ = run_concurrently(
        warehouse.spark, [insert_new_sales, partial(quarantine.append, new_rejects)]
    )
    return inserted


def stage_sale_files(warehouse: Warehouse, files: DataFrame) -> DataFrame:
    """Run ``stage_sales`` on the CSV files that landed since the last file load; older files are not parsed again."""
    loaded_files = warehouse.table("loaded_sale_files")
    if (watermark := loaded_files.last_id()) is not None:
        files = files.where(F.col("file_id") > watermark)
    max_file_id = files.agg(F.max("file_id")).first()[0]
    if max_file_id is None:
        return warehouse.staged_sales.no_rows()
    inserted = stage_sales(
        warehouse, materialize(as_landed_rows(files)), ["file_id", "row_id"]
    )
    loaded_files.append(files, max_file_id)
    return inserted


def geocode_new_sales(
    warehouse: Warehouse, responses: DataFrame, enrich: FillTransform | None = None
) -> GeocodedSales:
    """Geocode the sales staged since the last batch and append those with coordinates under their staging ids.

    The watermark is committed together with the rows, so no sale is skipped or appended twice.
    If given, ``enrich`` fills the derived columns before the write; otherwise a later update does.
    """
    last_staged_id = warehouse.staged_sales.last_id()
    new_sales = warehouse.staged_sales.appended_after(warehouse.flats.last_id())
    if new_sales.isEmpty():
        return GeocodedSales(warehouse.flats.no_rows(), None)

    hits = get_hits_for_rows(new_sales, street_address(), responses)
    match_observation = Observation()
    geocoded_sales = (
        geocode(new_sales, street_address(), hits.drop("address"))
        .observe(
            match_observation,
            (100 * F.avg(F.col("latitude").isNull().cast("int"))).alias(
                "percent_unmatched"
            ),
        )
        .where(has_coordinates())
        .withColumns(
            {
                "flat_id": F.col("sale_id"),
                "transaction_month": month_start(F.col("transaction_month")),
            }
        )
    )
    if enrich:
        geocoded_sales = enrich(
            materialize(conform_to_schema(geocoded_sales, warehouse.flats.schema))
        )
    added = warehouse.flats.append(geocoded_sales, last_staged_id)
    percent_unmatched = match_observation.get["percent_unmatched"]
    log.info(
        "The geocoder could not place %.2f%% of the newly staged sales.",
        percent_unmatched,
    )
    return GeocodedSales(added, percent_unmatched)
