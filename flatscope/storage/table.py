"""A Parquet table with a declared schema that jobs can append to and update safely."""

from collections.abc import Callable, Sequence
from itertools import dropwhile

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from flatscope.operators.columns import conform_to_schema
from flatscope.storage import files
from flatscope.storage.versions import (
    Version,
    find_abandoned_writes,
    publish,
    list_published_versions,
)

_APPEND = "append"

# These two kinds are suffixed with the version number of the latest append in the writer's snapshot.
_REPLACE = "replace"
_REWRITE = "rewrite"

TableTransform = Callable[[DataFrame], DataFrame | None]


class ConcurrentUpdate(RuntimeError):
    """Raised when another job updated the table after this job read it. Nothing was published; retry the job."""


class Table:
    """A versioned table made up of the latest ``update`` and every ``append`` that the update did not read.

    This lets one job append while another updates. ``settled`` is an optional SQL predicate that identifies
    complete rows. Updates write these to a separate partition, so the next update reads and rewrites only the
    open (unsettled) rows instead of the full history. An append-only table can set ``partition_column``
    instead to enable partition pruning. See ``files.parquet_writer`` for how ``repetitive`` affects
    compression.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        settled: str | None = None,
        partition_column: str | None = None,
        repetitive: bool = False,
    ):
        self.spark = spark
        self.folder = folder
        self.schema = StructType.fromDDL(schema)
        self._settled = settled
        self._partitioned_by = partition_column
        self._repetitive = repetitive

    def exists(self) -> bool:
        return bool(self._versions())

    def create(self) -> None:
        """Create an empty table if it does not exist."""
        if not self.exists():
            self.append(self.no_rows())

    def no_rows(self) -> DataFrame:
        """Return an empty DataFrame with the table's schema, which the optimizer prunes from joins and unions."""
        return conform_to_schema(self.spark.range(0).select(), self.schema).where(
            F.lit(False)
        )

    def read(self) -> DataFrame:
        """Read a snapshot of the table that later writes do not affect. A missing table reads as empty."""
        return self._scan(self._all_paths(self._versions()))

    def read_open(self) -> DataFrame:
        """Read the open rows, which are the input to the next ``update``."""
        return self._scan(self._open_paths(_get_active_versions(self._versions())))

    def append(self, df: DataFrame, last_id: int | None = None) -> DataFrame:
        """Append ``df`` and return its rows as stored. ``last_id`` records the high-water mark of allocated ids."""
        writer = self._writer(
            conform_to_schema(df, self.schema),
            self._partitioned_by,
            rebalance=bool(self._partitioned_by),
        )
        return self._scan(
            [publish(self.spark, self.folder, writer.parquet, _APPEND, last_id).path]
        )

    def update(self, transform: TableTransform) -> None:
        """Apply ``transform`` to the open rows and replace them with the result. Skip the write if it returns None."""
        versions = self._versions()
        self._supersede(
            versions,
            transform(self._scan(self._open_paths(_get_active_versions(versions)))),
            _REPLACE,
        )

    def rewrite(self, transform: TableTransform) -> None:
        """Like ``update``, but transform all rows, including settled ones."""
        versions = self._versions()
        self._supersede(
            versions, transform(self._scan(self._all_paths(versions))), _REWRITE
        )

    def compact(self, max_id: int | None = None) -> None:
        """Compact the table into evenly sized files if it has been appended to since its last update.

        Appends with a ``last_id`` above ``max_id`` are excluded so that ``appended_after`` can still read them.
        """
        versions = self._versions()
        appends = (
            version
            for version in _get_active_versions(versions)
            if version.kind == _APPEND
        )
        excluded = set(
            dropwhile(
                lambda version: max_id is None or (version.last_id or 0) <= max_id,
                appends,
            )
        )
        snapshot = [version for version in versions if version not in excluded]
        if len(_get_active_versions(snapshot)) > 1:
            self._publish_unless_changed(
                snapshot,
                self._scan(self._all_paths(snapshot)),
                _REWRITE,
                rebalance=True,
            )

    def last_id(self) -> int | None:
        """Return the highest ``last_id`` passed to ``append``, using only version metadata."""
        return max(
            (
                version.last_id
                for version in self._versions()
                if version.last_id is not None
            ),
            default=None,
        )

    def appended_after(self, last_id: int | None) -> DataFrame:
        """Read the appends whose high-water mark exceeds ``last_id``, without scanning older files."""
        appends = (
            version
            for version in self._versions()
            if version.kind == _APPEND and version.last_id is not None
        )
        return self._scan(
            [
                version.path
                for version in appends
                if last_id is None or version.last_id > last_id
            ]
        )

    def superseded(self) -> list[str]:
        """List the folders that new reads no longer use. They are safe to delete once running jobs have finished."""
        versions = self._versions()
        active_paths = set(self._all_paths(versions))
        stored_paths = self._parts(versions, settled=True) + self._open_paths(versions)
        return [
            path for path in stored_paths if path not in active_paths
        ] + find_abandoned_writes(self.spark, self.folder)

    def _versions(self) -> list[Version]:
        return list_published_versions(self.spark, self.folder)

    def _supersede(
        self, snapshot: list[Version], df: DataFrame | None, kind: str
    ) -> None:
        if self._partitioned_by:
            raise ValueError("A partitioned table can only be appended to.")
        if df is not None:
            self._publish_unless_changed(
                snapshot, conform_to_schema(df, self.schema), kind
            )

    def _publish_unless_changed(
        self, snapshot: list[Version], df: DataFrame, kind: str, rebalance: bool = False
    ) -> None:
        if self._settled:
            df = df.withColumn("settled", F.expr(self._settled).eqNullSafe(True))

        def write_and_check_conflicts(path: str) -> None:
            self._writer(
                df, "settled" if self._settled else self._partitioned_by, rebalance
            ).parquet(path)
            if _get_update_versions(self._versions()) != _get_update_versions(snapshot):
                raise ConcurrentUpdate(
                    f"Another job has updated or compacted {self.folder} meanwhile."
                )

        latest_append = max(
            (version.number for version in snapshot if version.kind == _APPEND),
            default=0,
        )
        publish(
            self.spark,
            self.folder,
            write_and_check_conflicts,
            f"{kind}-{latest_append}",
            self.last_id(),
        )

    def _all_paths(self, versions: list[Version]) -> list[str]:
        start = max(
            (
                index
                for index, version in enumerate(versions)
                if version.kind.startswith(_REWRITE)
            ),
            default=0,
        )
        return self._parts(versions[start:], settled=True) + self._open_paths(
            _get_active_versions(versions)
        )

    def _open_paths(self, versions: Sequence[Version]) -> list[str]:
        unsplit_paths = [
            version.path
            for version in versions
            if version.kind == _APPEND or not self._settled
        ]
        return unsplit_paths + self._parts(versions, settled=False)

    def _parts(self, versions: Sequence[Version], settled: bool) -> list[str]:
        """List the settled or open partition paths written by updates. Empty partitions have no folder."""
        if not self._settled:
            return []
        partition = f"settled={str(settled).lower()}"
        existing_paths = set(files.glob(self.spark, f"{self.folder}/*/{partition}"))
        return [
            path
            for version in versions
            if (path := f"{version.path}/{partition}") in existing_paths
        ]

    def _scan(self, paths: list[str]) -> DataFrame:
        if not paths:
            return self.no_rows()
        # Without this option, partition discovery fails when there are multiple root folders.
        reader = self.spark.read.schema(self.schema).option(
            "ignoreInvalidPartitionPaths", True
        )
        return reader.parquet(*paths).select(*self.schema.names)

    def _writer(
        self, df: DataFrame, partition_column: str | None, rebalance: bool
    ) -> DataFrameWriter:
        columns = [partition_column] if partition_column else []
        df = df.hint("rebalance", *columns) if rebalance else df
        return files.parquet_writer(df, self._repetitive).partitionBy(*columns)


def _get_update_versions(versions: list[Version]) -> list[Version]:
    return [version for version in versions if version.kind != _APPEND]


def _get_active_versions(versions: list[Version]) -> list[Version]:
    """Return the latest update and any appends not yet merged into an update."""
    updates = _get_update_versions(versions)
    last_merged_append = max(
        (int(update.kind.partition("-")[2] or update.number) for update in updates),
        default=0,
    )
    return updates[-1:] + [
        version
        for version in versions
        if version.kind == _APPEND and version.number > last_merged_append
    ]
