"""Queries that parse raw source documents into tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from flatscope.queries.context import DEFAULT_RUN_DATE, QueryContext
from flatscope.schemas import FIRST_SALE_MONTH, SALE_COLUMNS
from flatscope.sources import amenity_files, geocoder, resale_files


def resale_csv_scan(spark: SparkSession, input_dir: str) -> DataFrame:
    """Parse CSV files with differing headers into one typed table of sales from 2009 onwards."""
    sales = resale_files.read_sale_files(
        QueryContext(spark, input_dir).read("resale_files")
    )
    return sales.where(sales.transaction_month >= FIRST_SALE_MONTH).select(
        "file_id", *SALE_COLUMNS
    )


def amenity_csv_scan(spark: SparkSession, input_dir: str) -> DataFrame:
    """Parse the six kinds of amenity coordinate files into one table of names and coordinates."""
    return amenity_files.read_coordinate_files(
        QueryContext(spark, input_dir).read("amenity_files")
    )


def station_table_scan(
    spark: SparkSession, input_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Parse the names and opening dates of open stations from HTML tables, keeping duplicates."""
    stations = amenity_files.read_stations(
        QueryContext(spark, input_dir).read("amenity_files"), run_date
    )
    return stations.withColumnRenamed("name", "station")


def dataset_catalog(spark: SparkSession, input_dir: str) -> DataFrame:
    """List the datasets in the sales collection, flagging those read by daily loads."""
    return QueryContext(spark, input_dir).datasets()


def cpi_series(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the monthly consumer price index series from the latest valid release."""
    return QueryContext(spark, input_dir).index().select("month", "cpi")


def geocoder_first_hits(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the first result of the latest geocoder response for each search term."""
    return QueryContext(spark, input_dir).hits()


def landmark_exact_match(spark: SparkSession, input_dir: str) -> DataFrame:
    """Geocode each search term using the first exact name match across all result pages."""
    return geocoder.get_exact_hits(
        QueryContext(spark, input_dir).read("geocoder_responses")
    )
