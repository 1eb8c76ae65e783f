"""Tests for versioned tables, result publishing and scratch storage."""

import csv
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from flatscope.session import create_local_df
from flatscope.storage.scratch import materialize, scratch_folder, scratch_scope
from flatscope.storage.table import ConcurrentUpdate, Table
from flatscope.storage.versions import publish_csv, publish_tables, read_published
from tests.support import (
    SimulatedJobFailure,
    local,
    spark_setting,
    stopping_before,
    to_sorted_tuples,
)

SCHEMA = "item_id bigint, price double"


@pytest.fixture
def table(spark, tmp_path) -> Table:
    return Table(spark, str(tmp_path / "items"), SCHEMA, settled="price IS NOT NULL")


@pytest.fixture
def items(spark):
    return lambda *rows: create_local_df(spark, rows, SCHEMA)


def create_failing_df(spark):
    return spark.range(100).selectExpr(
        "if(id < 99, id, raise_error('lost')) AS item_id"
    )


def test_missing_table_reads_as_empty_and_create_is_idempotent(table, items):
    assert not table.exists() and table.read().dtypes == items().dtypes
    table.create()
    assert table.exists() and table.read().isEmpty()
    table.append(items((1, 2.0)))
    table.create()
    assert to_sorted_tuples(table.read()) == [(1, 2.0)]


def test_append_conforms_rows_to_table_schema(spark, table):
    assert to_sorted_tuples(
        table.append(create_local_df(spark, [("x", 1)], "extra string, item_id int"))
    ) == [(1, None)]


def test_failed_write_leaves_table_unchanged(spark, table, items):
    table.append(items((1, None)), last_id=1)
    for write in (
        lambda df: table.update(lambda _: df),
        lambda df: table.append(df, last_id=99),
    ):
        with pytest.raises(PySparkException, match="lost"):
            write(create_failing_df(spark))
    table.append(items((2, None)))
    assert to_sorted_tuples(table.read()) == [(1, None), (2, None)]
    assert table.last_id() == 1


def test_reads_have_snapshot_isolation(table, items):
    table.append(items((1, None)))
    snapshot_df = table.read()
    table.update(lambda _: items((1, 5.0)))
    assert (to_sorted_tuples(snapshot_df), to_sorted_tuples(table.read())) == (
        [(1, None)],
        [(1, 5.0)],
    )


def test_update_does_not_rewrite_settled_partition(table, items):
    table.update(lambda _: items((1, 5.0), (2, None)))
    settled_files = set(table.read().inputFiles()) - set(table.read_open().inputFiles())
    table.append(items((3, None)))
    assert to_sorted_tuples(table.read_open()) == [(2, None), (3, None)]

    table.update(lambda df: df.fillna(7.0))
    assert table.read_open().isEmpty()
    assert to_sorted_tuples(table.read()) == [(1, 5.0), (2, 7.0), (3, 7.0)]
    assert settled_files and settled_files < set(table.read().inputFiles())


def test_update_preserves_concurrent_append(table, items):
    table.append(items((1, None)), last_id=1)

    def fill_nulls_with_concurrent_append(df):
        table.append(items((2, None)), last_id=2)
        return df.fillna(5.0)

    table.update(fill_nulls_with_concurrent_append)
    assert (to_sorted_tuples(table.read()), table.last_id()) == (
        [(1, 5.0), (2, None)],
        2,
    )
    table.update(lambda df: df.fillna(7.0))
    assert to_sorted_tuples(table.read()) == [(1, 5.0), (2, 7.0)]


def test_update_fails_when_concurrent_update_commits_first(table, items):
    table.append(items((1, None)))

    def fill_nulls_with_concurrent_update(df):
        table.update(lambda concurrent_df: concurrent_df.fillna(1.0))
        return df.fillna(2.0)

    with pytest.raises(ConcurrentUpdate):
        table.update(fill_nulls_with_concurrent_update)
    assert to_sorted_tuples(table.read()) == [(1, 1.0)]


def test_compaction_rewrites_table_into_single_version(spark, table, items):
    table.append(spark.range(20_000).selectExpr("-1 - id AS item_id", "1.0 AS price"))
    table.update(lambda df: df)
    for item_id in range(1, 6):
        table.append(items((item_id, None)), last_id=item_id)
        if item_id in (2, 5):
            table.compact()
    partition_dirs = sorted(
        Path(file).parts[-3:-1] for file in table.read().inputFiles()
    )
    assert (
        partition_dirs == [("000009", "settled=false"), ("000009", "settled=true")]
        and table.read().count() == 20_005
    )
    assert table.last_id() == 5 and len(table.superseded()) == 9
    table.update(lambda df: df.fillna(7.0))
    assert to_sorted_tuples(table.read().where("item_id > 0")) == [
        (item_id, 7.0) for item_id in range(1, 6)
    ]


def test_update_fails_on_concurrent_compaction_without_duplicating_rows(table, items):
    table.append(items((1, None)))

    def fill_nulls_with_concurrent_compaction(df):
        table.append(items((2, None)))
        table.compact()
        return df.fillna(5.0)

    with pytest.raises(ConcurrentUpdate):
        table.update(fill_nulls_with_concurrent_compaction)
    assert to_sorted_tuples(table.read()) == [(1, None), (2, None)]


def test_compaction_keeps_month_partitions_and_ungeocoded_sales_separate(
    spark, warehouse
):
    staging_table = warehouse.staged_sales
    schema = "sale_id bigint, transaction_month string"
    sales = [(1, "2024-01"), (2, "2024-01"), (3, "2024-02"), (4, "2024-02")]
    for sale in sales:
        staging_table.append(create_local_df(spark, [sale], schema), last_id=sale[0])
    warehouse.flats.append(warehouse.flats.no_rows(), last_id=3)
    warehouse.compact()
    assert (
        to_sorted_tuples(staging_table.read(), "sale_id", "transaction_month") == sales
        and len(staging_table.read().inputFiles()) == 3
    )
    assert to_sorted_tuples(staging_table.appended_after(3), "sale_id") == [(4,)]


def test_rewrite_also_updates_settled_rows(table, items):
    table.update(lambda _: items((1, 5.0), (2, None)))
    table.rewrite(lambda df: df.withColumn("price", df.price * 2))
    table.rewrite(lambda _: None)
    assert (
        to_sorted_tuples(table.read()) == [(1, 10.0), (2, None)]
        and len(table.superseded()) == 2
    )


def test_appended_after_reads_incrementally_from_high_water_mark(table, items):
    table.append(items((1, None)), last_id=5)
    table.append(items((6, None)), last_id=9)
    assert to_sorted_tuples(table.appended_after(None), "item_id") == [(1,), (6,)]
    assert to_sorted_tuples(table.appended_after(5), "item_id") == [(6,)]
    assert table.appended_after(table.last_id()).isEmpty()


def test_read_skips_exactly_the_superseded_files(table, items):
    table.append(items((1, 5.0), (2, None)), last_id=2)
    table.update(lambda df: df)
    with stopping_before("append"), pytest.raises(SimulatedJobFailure):
        table.append(items((3, None)))
    table.update(lambda df: df)
    all_files = set(Path(table.folder).rglob("*.parquet"))
    superseded_files = {
        file
        for directory in table.superseded()
        for file in local(directory).rglob("*.parquet")
    }
    assert superseded_files and all_files - superseded_files == set(
        map(local, table.read().inputFiles())
    )


def test_publish_tables_is_atomic(spark, tmp_path, items):
    output_dir = str(tmp_path / "report")
    publish_tables(spark, output_dir, {"a": lambda: items((1, 1.0)), "b": items})
    with pytest.raises(PySparkException, match="lost"):
        publish_tables(
            spark,
            output_dir,
            {"a": lambda: items((2, 2.0)), "b": lambda: create_failing_df(spark)},
        )
    assert to_sorted_tuples(read_published(spark, output_dir, "a")) == [(1, 1.0)]
    assert read_published(spark, output_dir, "b").isEmpty()


def test_publish_csv_uses_standard_quoting(spark, tmp_path):
    version = publish_csv(
        create_local_df(spark, [('say "hi", then',)], "note string"), str(tmp_path)
    )
    [file] = Path(version.path).glob("*.csv")
    assert list(csv.reader(file.read_text().splitlines())) == [
        ["note"],
        ['say "hi", then'],
    ]


def test_materialize_writes_to_configured_checkpoint_dir(spark, tmp_path, items):
    allow_core_conf_changes = spark_setting(
        spark, "spark.sql.legacy.setCommandRejectsSparkCoreConfs", False
    )
    with allow_core_conf_changes, spark_setting(
        spark, "spark.checkpoint.dir", str(tmp_path)
    ):
        [file] = materialize(items((1, 1.0))).inputFiles()
    assert local(file).is_relative_to(tmp_path)


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    mock_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_folder(mock_spark)


def test_scratch_scope_cleans_up_only_its_own_files(spark, items):
    outer_df = materialize(items((1, 1.0)))
    with scratch_scope(spark):
        [inner_file] = materialize(items((2, 2.0))).inputFiles()
    assert not local(inner_file).exists()
    assert to_sorted_tuples(outer_df) == [(1, 1.0)]
