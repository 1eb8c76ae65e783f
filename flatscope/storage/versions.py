"""Immutable, versioned output folders.

Each write goes to a new numbered folder and is committed by adding an empty marker file.
Partial writes are therefore never visible, readers keep a consistent snapshot during
concurrent writes, and no job ever overwrites or deletes stored data.
"""

import logging
from collections.abc import Callable, Mapping
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from flatscope.session import run_concurrently
from flatscope.storage import files

log = logging.getLogger(__name__)

# Markers are named _PUBLISHED.<kind> or _PUBLISHED.<kind>.<last id>, so one listing returns all version metadata.
_MARKER = "_PUBLISHED."


class Version(NamedTuple):
    """A committed write and its metadata."""

    number: int
    path: str
    kind: str
    last_id: int | None


def list_published_versions(spark: SparkSession, folder: str) -> list[Version]:
    """List the published versions under ``folder``, oldest first."""
    return sorted(
        map(_parse_version_marker, files.glob(spark, f"{folder}/[0-9]*/{_MARKER}*"))
    )


def latest_version(spark: SparkSession, folder: str) -> Version:
    """Return the latest published version under ``folder``."""
    versions = list_published_versions(spark, folder)
    if not versions:
        raise FileNotFoundError(f"Nothing has been published under {folder}.")
    return versions[-1]


def find_abandoned_writes(spark: SparkSession, folder: str) -> list[str]:
    """List the folders of uncommitted writes that precede the latest published version."""
    published_numbers = {
        version.number for version in list_published_versions(spark, folder)
    }
    uncommitted_paths = (
        path
        for path in files.glob(spark, f"{folder}/[0-9]*")
        if _parse_version_number(path) not in published_numbers
    )
    return [
        path
        for path in uncommitted_paths
        if _parse_version_number(path) < max(published_numbers, default=0)
    ]


def publish(
    spark: SparkSession,
    folder: str,
    write_fn: Callable[[str], object],
    kind: str = "done",
    last_id: int | None = None,
) -> Version:
    """Call ``write_fn`` with the next version's path, then commit the version by creating its marker file."""
    number = (
        max(
            map(_parse_version_number, files.glob(spark, f"{folder}/[0-9]*")), default=0
        )
        + 1
    )
    path = f"{folder}/{number:06d}"
    write_fn(path)
    files.create_file(
        spark, f"{path}/{_MARKER}{kind}" + ("" if last_id is None else f".{last_id}")
    )
    log.info("Published %s", path)
    return Version(number, path, kind, last_id)


def publish_csv(df: DataFrame, folder: str) -> Version:
    """Export ``df`` as standard CSV with a header."""
    return publish(
        df.sparkSession, folder, partial(df.write.csv, header=True, escape='"')
    )


def publish_tables(
    spark: SparkSession, folder: str, builders: Mapping[str, Callable[[], DataFrame]]
) -> dict[str, DataFrame]:
    """Build tables concurrently, publish them atomically in place of the previous set, and read them back."""
    tables = {}

    def write_table(path: str, name: str) -> None:
        df = builders[name]()
        df.write.parquet(f"{path}/{name}")
        tables[name] = spark.read.schema(df.schema).parquet(f"{path}/{name}")

    publish(
        spark,
        folder,
        lambda path: run_concurrently(
            spark, [partial(write_table, path, name) for name in builders]
        ),
    )
    return {name: tables[name] for name in builders}


def read_published(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table from the latest version written by ``publish_tables``."""
    return spark.read.parquet(f"{latest_version(spark, folder).path}/{name}")


def _parse_version_marker(marker: str) -> Version:
    path, _, metadata = marker.rpartition(f"/{_MARKER}")
    kind, _, last_id = metadata.partition(".")
    return Version(
        _parse_version_number(path), path, kind, int(last_id) if last_id else None
    )


def _parse_version_number(path: str) -> int:
    return int(path.rpartition("/")[2])
