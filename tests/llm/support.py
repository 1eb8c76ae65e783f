"""Synthetic corpora for testing the corpus operators."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flatscope.session import create_local_df

SYLLABLES = {
    "north": ["sk", "jor", "hal", "ve", "bjø", "rin", "ul", "gar"],
    "south": ["ma", "lo", "ci", "ta", "nu", "pé", "ri", "zo"],
    "east": ["ко", "ри", "на", "же", "ло", "ву", "да", "ше"],
}

# Names that the operators use for their output and intermediate columns.
CLASHING_COLUMNS = (
    "score label draw count votes lang_pred fingerprint component_id row copy weight below place stratum digest "
    "shard slot host wrapper id_range start length item_id steps position rank query_tile"
).split()


def prose(seed: int, words: int = 80, language: str = "south") -> str:
    """Generate sentences of synthetic words, deterministically for a given seed."""
    rng = random.Random(seed)
    tokens = (
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(words)
    )
    return " ".join(
        token + rng.choice(["", "", "", "", "", "", ",", "."]) for token in tokens
    )


def make_documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential IDs starting at 0."""
    return create_documents_df(spark, enumerate(texts))


def create_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return create_local_df(spark, rows, "doc_id bigint, text string")


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    extra_columns = [
        name for name in [*CLASHING_COLUMNS, "odd.name"] if name not in df.columns
    ]
    return df.select("*", *(F.lit("mine").alias(name) for name in extra_columns))


LONG_TEXT = prose(0, 70_000)

# Null, empty, blank, unusual and very long texts; duplicate texts, a duplicate row, a duplicate ID and a null ID.
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n "),
    (4, "12 345 !?"),
    (5, "İstanbul 😀 漢字かな \x00   a"),
    (6, LONG_TEXT),
    (7, prose(7)),
    (8, prose(7)),
    (9, prose(9)),
    (9, prose(9)),
    (10, prose(10)),
    (10, prose(11)),
    (None, prose(12)),
    (-(2**63), prose(13)),
]


def create_edge_case_documents(spark: SparkSession) -> DataFrame:
    return with_conflicting_columns(create_documents_df(spark, EDGE_CASE_ROWS))
