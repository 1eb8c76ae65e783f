"""Data quality audits of the landed and stored data."""

from pyspark.sql import DataFrame, SparkSession

from flatscope.operators.columns import labelled
from flatscope.plans import audits, sale_loads
from flatscope.queries.context import QueryContext
from flatscope.schemas import SALE_KEY
from flatscope.sources import amenity_files


def sale_key_null_audit(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count missing values in each column of the sale key, for both landed and stored sales."""
    context = QueryContext(spark, input_dir)
    keys = {"resale_rows": sale_loads.LANDED_KEY, "flats": SALE_KEY}
    return labelled(
        "table_name",
        {
            name: audits.count_missing_values(context.read(name), key)
            for name, key in keys.items()
        },
    )


def duplicate_key_audit(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count duplicate natural keys in each table."""
    context = QueryContext(spark, input_dir)
    keys = {
        "resale_rows": sale_loads.LANDED_KEY,
        "flats": SALE_KEY,
        "school_rows": ["school_name"],
        "supermarket_rows": ["premise_address"],
    }
    results = {
        name: audits.summarise_duplicate_keys(context.read(name), key)
        for name, key in keys.items()
    }
    amenities = audits.with_natural_key(context.read("amenities"))
    return labelled(
        "table_name",
        results
        | {
            "amenities": audits.summarise_duplicate_keys(
                amenities, ["kind", "natural_key"]
            )
        },
    )


def orphan_pair_audit(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find schools and supermarkets that are paired with flats but missing from every source download."""
    context = QueryContext(spark, input_dir)
    return audits.find_orphaned_amenities(
        *map(context.read, ["flats", "amenities", "school_rows", "supermarket_rows"])
    )


def sales_missed_by_live_loads(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count, by month, the sales that only a backfill would load because they landed outside the daily window."""
    context = QueryContext(spark, input_dir)
    live_rows = sale_loads.filter_by_datasets(
        context.read("resale_rows"), context.datasets().where("is_live")
    )
    return audits.count_missed_sales(live_rows, context.read("flats"))


def geocode_miss_rate(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the share of backfilled sales with no geocoder match."""
    context = QueryContext(spark, input_dir)
    return audits.geocoder_miss_rate(context.listed_sales(), context.hits())


def unlocated_addresses(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the addresses whose sales are excluded from the warehouse because they have no coordinates."""
    context = QueryContext(spark, input_dir)
    return audits.addresses_without_location(context.listed_sales(), context.hits())


def quarantined_sales(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the landed rows that a backfill quarantines, each with its rejection reason."""
    rejected = sale_loads.get_rejected_sales(
        QueryContext(spark, input_dir).listed_sales()
    )
    return rejected.select("row_id", "dataset_id", "month", "reason")


def park_file_audit(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find the park files that are unreadable or contain features that a load skips."""
    return amenity_files.find_invalid_park_files(
        QueryContext(spark, input_dir).read("amenity_files")
    )
