"""Text normalization and categorical encoding."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalize_search_text(text: Column) -> Column:
    """Replace spaces with ``+`` to match the geocoder's stored query format."""
    return F.replace(text, F.lit(" "), F.lit("+"))


def title_case(text: Column) -> Column:
    """Convert to title case, treating every non-letter as a word boundary: ``TYPE S1S2`` becomes ``Type S1S2``.

    ``initcap`` splits words only on spaces, so a temporary space is inserted after each non-letter.
    """
    return F.regexp_replace(
        F.initcap(F.regexp_replace(text, r"(\P{L})", "$1 ")), r"(\P{L}) ", "$1"
    )


def sentence_case(name: Column) -> Column:
    """A column name as a caption: ``floor_area_sqm`` gives ``Floor area sqm``."""
    words = F.replace(name, F.lit("_"), F.lit(" "))
    return F.concat(F.upper(F.left(words, F.lit(1))), F.substr(words, F.lit(2)))


def ordinal_encode(value: Column, categories: Sequence[str]) -> Column:
    """Return the zero-based index of ``value`` in ``categories``, or null if it is not listed."""
    return (F.nullifzero(F.array_position(F.lit(list(categories)), value)) - 1).cast(
        "int"
    )


def indicator_columns(
    value: Column, groups: Mapping[str, Sequence[str]]
) -> dict[str, Column]:
    """Build one indicator column per category group: 1 if ``value`` is in the group, else 0 (including for null)."""
    return {
        name: F.when(value.isin(*categories), 1).otherwise(0)
        for name, categories in groups.items()
    }
