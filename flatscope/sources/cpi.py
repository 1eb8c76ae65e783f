"""Parsers for consumer price index (CPI) releases.

Months have four-digit years, so a series has at most 120,000 rows and is always safe to broadcast.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flatscope.functions.parsing import finite_number, named_month
from flatscope.operators.columns import pushdown_barrier
from flatscope.operators.merge import first_per_key, last_per_key
from flatscope.sources.documents import parse_json


def get_latest_index(responses: DataFrame) -> DataFrame:
    """Return ``month``, ``cpi`` and ``response_id`` from the latest valid release.

    Gaps are not backfilled from older releases.
    """
    return _monthly_values(
        _parse_valid_releases(responses).orderBy(F.desc("response_id")).limit(1)
    )


def get_first_published_index(responses: DataFrame) -> DataFrame:
    """Return the earliest published non-null, non-zero CPI value for each month.

    A real price is computed from the first release with a valid value and is never revised, so
    deflating once by this series is equivalent to applying every release in order.
    """
    valid_values = _monthly_values(_parse_valid_releases(responses)).where(
        F.col("cpi") != 0
    )
    return first_per_key(valid_values, ["month"], ["response_id"])


def _parse_valid_releases(responses: DataFrame) -> DataFrame:
    overall_index = F.from_json(F.get("document.Data.row", 0), "columns array<string>")
    return (
        parse_json(responses, "Data struct<row array<string>>")
        .select("response_id", overall_index["columns"].alias("entries"))
        .where(F.col("entries").isNotNull())
    )


def _monthly_values(releases: DataFrame) -> DataFrame:
    values = (
        releases.select(
            "response_id", F.posexplode("entries").alias("position", "text")
        )
        .withColumn(
            "entry", pushdown_barrier(F.from_json("text", "key string, value string"))
        )
        .select(
            named_month(F.col("entry.key")).alias("month"),
            finite_number(F.col("entry.value")).alias("cpi"),
            "response_id",
            "position",
        )
        .where(F.col("month").isNotNull())
    )
    return last_per_key(values, ["response_id", "month"], ["position"]).drop("position")
