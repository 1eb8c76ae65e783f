"""Stored geocoder responses. Rows are geocoded by joining against these instead of calling the API per row."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flatscope.functions.geo import Point
from flatscope.functions.parsing import finite_number
from flatscope.functions.text import normalize_search_text
from flatscope.operators.columns import pushdown_barrier
from flatscope.operators.joins import lookup_join
from flatscope.operators.merge import last_per_key
from flatscope.operators.sizing import repartition_small_input
from flatscope.schemas import LOCATION_COLUMNS
from flatscope.sources.documents import parse_json

CBD_LANDMARK = "CENTRAL BOURSE MRT Station"

_PAGE_SCHEMA = "totalNumPages string, results array<string>"
_RESULT_SCHEMA = (
    "SEARCHVAL string, ADDRESS string, POSTAL string, LATITUDE string, LONGITUDE string"
)


def get_first_hits(responses: DataFrame) -> DataFrame:
    """Return the coordinates, ``postal`` and ``address`` of the first result in each ``search_val``'s latest response.

    The values are null if the latest response failed or has no results. Bodies are parsed before
    deduplication so that only the extracted fields are shuffled.
    """
    first_pages = repartition_small_input(
        responses.where(F.col("page_num") == 1), "response_id"
    )
    return last_per_key(
        _parse_first_results(first_pages), ["search_val"], ["response_id"]
    ).drop("response_id")


def get_exact_hits(responses: DataFrame) -> DataFrame:
    """Return the page, position and coordinates of the first exact title match per ``search_val``, ignoring case."""
    expected_title = F.lower(F.replace("search_val", F.lit("+"), F.lit(" ")))
    results = F.transform(
        "document.results", lambda result: F.from_json(result, _RESULT_SCHEMA)
    )
    titles = F.transform("results.SEARCHVAL", lambda title: F.lower(title))
    position = F.nullifzero(F.array_position(titles, expected_title))
    pages = (
        parse_json(
            repartition_small_input(
                responses.where(F.col("page_num") >= 1), "response_id"
            ),
            _PAGE_SCHEMA,
        )
        .withColumn("results", pushdown_barrier(results))
        .withColumn("position", position.cast("int"))
        .select(
            "search_val",
            "page_num",
            "response_id",
            finite_number(F.col("document.totalNumPages")).alias("last_page"),
            "position",
            *_coordinates(F.get("results", F.col("position") - 1)),
        )
    )
    pages = last_per_key(pages, ["search_val", "page_num"], ["response_id"])

    match = F.when(
        F.col("position").isNotNull(),
        F.struct("page_num", "position", *LOCATION_COLUMNS),
    )
    searches = pages.groupBy("search_val").agg(
        F.min("page_num").alias("first_page"),
        F.min_by("last_page", "page_num").alias("last_page"),
        F.min(match).alias("match"),
    )
    in_range_match = F.when(
        F.col("match.page_num") <= F.col("last_page"), F.col("match")
    )
    return (
        searches.where(F.col("first_page") == 1)
        .withColumn("match", in_range_match)
        .select("search_val", "match.*")
    )


def get_hits_for_rows(
    df: DataFrame, search_text: Column, responses: DataFrame
) -> DataFrame:
    """Run ``get_first_hits`` only for the search texts in ``df``, so daily loads do not parse every stored response."""
    search_keys = df.select(
        normalize_search_text(search_text).alias("search_val")
    ).distinct()
    return get_first_hits(
        lookup_join(responses, search_keys, ["search_val"], "left_semi")
    )


def geocode(df: DataFrame, search_text: Column, hits: DataFrame) -> DataFrame:
    """Add the columns of ``hits`` found for each row's ``text``; they are null if it was never searched."""
    return lookup_join(
        df.withColumn("search_val", normalize_search_text(search_text)),
        hits,
        ["search_val"],
    ).drop("search_val")


def locate_landmark(responses: DataFrame, name: str = CBD_LANDMARK) -> Point:
    """Return the geocoded location of a named landmark. Unknown coordinates are None."""
    landmark_responses = responses.where(
        (F.col("search_val") == normalize_search_text(F.lit(name)))
        & (F.col("page_num") == 1)
    )
    latest_response = landmark_responses.orderBy(F.desc("response_id")).limit(1)
    return Point(
        *(
            _parse_first_results(latest_response).select(*LOCATION_COLUMNS).first()
            or (None, None)
        )
    )


def _parse_first_results(pages: DataFrame) -> DataFrame:
    return (
        parse_json(pages, _PAGE_SCHEMA)
        .withColumn(
            "result",
            pushdown_barrier(F.from_json(F.get("document.results", 0), _RESULT_SCHEMA)),
        )
        .select(
            "search_val",
            *_coordinates(F.col("result")),
            F.col("result.POSTAL").alias("postal"),
            F.col("result.ADDRESS").alias("address"),
            "response_id",
        )
    )


def _coordinates(result: Column) -> list[Column]:
    return [
        finite_number(result[column.upper()]).alias(column)
        for column in LOCATION_COLUMNS
    ]
