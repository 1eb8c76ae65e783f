import zlib
from collections import Counter

import pyarrow.parquet as pq

from flatscope.llm.queries import shard_assignments
from flatscope.llm.sharding import assign_shards, write_shards
from flatscope.llm.stages import read_table
from flatscope.session import create_local_df
from tests.llm.support import EDGE_CASE_ROWS, with_conflicting_columns
from tests.support import local, to_sorted_tuples

SCHEMA = "doc_id bigint, text string, source string"
SOURCE_COUNTS = {"web": 1201, "books": 420, None: 140, "code": 35}


def assert_balanced_and_contiguous(
    assignments: list[tuple[int, int]], num_shards: int
) -> None:
    shard_sizes = Counter(shard for shard, _ in assignments)
    assert sorted(assignments) == [
        (shard, slot)
        for shard in range(num_shards)
        for slot in range(shard_sizes[shard])
    ]
    assert (
        max(shard_sizes.values())
        - min(shard_sizes[shard] for shard in range(num_shards))
        <= 1
    )


def create_mixed_source_documents(spark):
    return create_local_df(
        spark,
        [
            (doc_id, "", source)
            for doc_id, source in enumerate(Counter(SOURCE_COUNTS).elements())
        ],
        SCHEMA,
    )


def test_shard_assignment_depends_on_seed_not_partitioning(spark):
    baseline = to_sorted_tuples(assign_shards(create_mixed_source_documents(spark), 7))
    assert (
        baseline
        == to_sorted_tuples(
            assign_shards(create_mixed_source_documents(spark).repartition(5), 7)
        )
        != to_sorted_tuples(assign_shards(create_mixed_source_documents(spark), 7, 1))
    )
    assert len({shard for *_, shard, _ in baseline[:50]}) == 7


def test_edge_case_rows_are_assigned_slots_and_written_in_order(spark, tmp_path):
    docs_df = with_conflicting_columns(
        create_local_df(spark, [(*row, None) for row in EDGE_CASE_ROWS], SCHEMA)
    )
    original_rows = to_sorted_tuples(docs_df.drop("shard", "slot"))
    sharded_df = assign_shards(docs_df, 40)
    assert_balanced_and_contiguous(to_sorted_tuples(sharded_df, "shard", "slot"), 40)
    assert to_sorted_tuples(sharded_df.drop("shard", "slot")) == original_rows

    path = write_shards(docs_df, str(tmp_path), 3).path
    assert_balanced_and_contiguous(
        to_sorted_tuples(spark.read.parquet(path), "shard", "slot"), 3
    )
    assert (
        to_sorted_tuples(spark.read.parquet(path).drop("shard", "slot"))
        == original_rows
    )
    files = sorted(local(path).glob("shard=0/*.parquet"))
    assert [
        slot
        for file in files
        for slot in pq.ParquetFile(file).read()["slot"].to_pylist()
    ] == list(range(5))


def test_empty_input_returns_no_assignments(spark):
    assert assign_shards(create_local_df(spark, [], SCHEMA), 4).count() == 0


def test_query_returns_metadata_for_every_document(spark, small_input):
    assignments_df = shard_assignments(spark, small_input)
    documents = to_sorted_tuples(
        read_table(spark, small_input, "documents"), "doc_id", "text"
    )
    expected = [
        (doc_id, len(text.encode()) + 16, zlib.crc32(text.encode()), "rows", None)
        for doc_id, text in documents
    ]
    assert to_sorted_tuples(assignments_df.drop("shard", "slot")) == expected
    assert_balanced_and_contiguous(
        to_sorted_tuples(assignments_df, "shard", "slot"), 40
    )
