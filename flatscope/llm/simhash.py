"""Near-duplicate detection using SimHash fingerprints and a Gray-order index.

Fingerprints within Hamming distance d match on at least one of any d + 1 disjoint bit blocks. The blocks
serve as bucket keys, and a ``GrayIndex`` finds the edges within each task. Only distinct fingerprints are
searched, so exact duplicates add no search cost, and each task emits at most one edge per fingerprint.
"""

import math
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flatscope.llm.batches import map_text_batches
from flatscope.llm.components import connected_components
from flatscope.llm.gray_index import GrayIndex
from flatscope.operators.columns import union_by_name
from flatscope.operators.joins import lookup_join
from flatscope.operators.sizing import shuffle_partitions
from flatscope.storage.scratch import materialize

HASH_SEED = 42

_BITS = 64

# Maximum number of shingles per chunk, so the uint16 bit counts cannot overflow.
_SHINGLES_PER_COUNT = (1 << 16) - 1


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """Compute the SimHash as a signed 64-bit integer: the bits set in over half of the shingles' XXH64 hashes.

    Text is split on ASCII whitespace and only A to Z are lowercased. A text with fewer than
    ``shingle_words`` words forms a single shingle. Null texts and texts without words have fingerprint zero.
    """

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        packed = b"".join(_simhash(text, shingle_words) for text in texts.to_pylist())
        return pa.array(np.frombuffer(packed, "<i8"))

    return map_text_batches(text, fingerprint_batch, "bigint")


def near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    max_bucket: int = 50_000,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, the minimum id in its connected component.

    Duplicate rows are preserved. A row with a null id connects other rows but never supplies the component id,
    so ``component_id`` is null only if all ids in the group are. ``root``, the group's minimum fingerprint,
    is never null. Columns other than ``doc_id`` and ``text`` are ignored.
    """
    fingerprints = materialize(
        documents.select(
            "doc_id", fingerprint(F.col("text"), shingle_words).alias("fingerprint")
        )
    )
    return group_fingerprints(fingerprints, max_distance, max_bucket)


def group_fingerprints(
    fingerprints: DataFrame, max_distance: int = 3, max_bucket: int = 50_000
) -> DataFrame:
    """Add ``component_id`` and ``root`` to materialized (doc_id, fingerprint) rows.

    ``max_bucket`` only affects task size, not the result.
    """
    if not 0 <= max_distance < _BITS or max_bucket < 2**max_distance:
        raise ValueError(
            "The distance must be below 64 bits, and a bucket must hold 2 ** max_distance fingerprints."
        )
    distinct = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    )
    roots = connected_components(
        union_by_name(
            _find_near_duplicate_edges(
                distinct.select("fingerprint"), max_distance, max_bucket
            )
        )
    )
    with_roots = distinct.join(
        roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    with_roots = materialize(
        with_roots.withColumn("root", F.coalesce("root", "fingerprint"))
    )
    component_ids = with_roots.groupBy("root").agg(
        F.min("first_id").alias("component_id")
    )
    components = lookup_join(with_roots, component_ids, ["root"], "inner").select(
        "fingerprint", "component_id", "root"
    )
    return lookup_join(fingerprints, components, ["fingerprint"], "inner")


def deduplicate_by_group(
    documents: DataFrame, groups: DataFrame, shingle_words: int = 3
) -> DataFrame:
    """Return the row with the minimum id in each of the ``groups``, unchanged and without duplicates.

    Different texts that share an id are kept or dropped together. A group with only null ids keeps the minimum
    text that has its minimum fingerprint, so ``shingle_words`` must match the value used to build the groups.
    """
    deduplicated = _deduplicate_by_id(
        documents, groups.where(F.col("doc_id").isNotNull())
    )
    null_id_roots = materialize(
        groups.where(F.col("component_id").isNull()).select("root").distinct()
    )
    if null_id_roots.isEmpty():
        return deduplicated
    root = fingerprint(F.col("text"), shingle_words).alias("root")
    null_id_rows = documents.where(F.col("doc_id").isNull()).select(
        F.struct("*").alias("row"), root
    )
    ranked = null_id_rows.withColumn(
        "copy", F.row_number().over(Window.partitionBy("root").orderBy("row.text"))
    )
    return deduplicated.union(
        ranked.where(F.col("copy") == 1)
        .join(null_id_roots, "root", "left_semi")
        .select("row.*")
    )


def _deduplicate_by_id(documents: DataFrame, groups: DataFrame) -> DataFrame:
    """Deduplicate the documents that have a non-null id.

    Only dropped or duplicated ids are joined to the texts, which avoids a shuffle if those ids fit in a broadcast.
    """
    is_first = F.bool_or(F.col("doc_id") == F.col("component_id")).alias("is_first")
    id_stats = groups.groupBy("doc_id").agg(is_first, F.count("*").alias("n_rows"))
    affected_ids = materialize(
        id_stats.where(~F.col("is_first") | (F.col("n_rows") > 1))
    )
    join_condition = documents["doc_id"] == affected_ids["doc_id"]
    duplicate_ids = affected_ids.where("is_first")
    unique_docs = documents.where(F.col("doc_id").isNotNull()).join(
        affected_ids, join_condition, "left_anti"
    )
    if duplicate_ids.isEmpty():
        return unique_docs
    row_num = F.row_number().over(
        Window.partitionBy("doc_id", F.xxhash64("text")).orderBy("doc_id")
    )
    ranked = documents.join(duplicate_ids, join_condition, "left_semi").select(
        F.struct("*").alias("row"), row_num.alias("copy")
    )
    return unique_docs.union(ranked.where(F.col("copy") == 1).select("row.*"))


def _simhash(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[start:] for start in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8"
    )
    bit_counts = np.zeros(_BITS, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_COUNT):
        bits = np.unpackbits(
            hashes[start : start + _SHINGLES_PER_COUNT].view(np.uint8),
            bitorder="little",
        )
        bit_counts += bits.reshape(-1, _BITS).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > len(hashes), bitorder="little").tobytes()


def _find_near_duplicate_edges(
    fingerprints: DataFrame, max_distance: int, max_bucket: int
) -> Iterator[DataFrame]:
    """Yield edges between distinct fingerprints that give the same components as all pairs within ``max_distance``.

    Fingerprints are bucketed by (``mask``, ``pattern``). An oversized bucket is split recursively on
    blocks of the bits that still vary within it, until every bucket fits in a task.
    """
    bucket_keys = ["mask", "pattern"]
    row_count = fingerprints.count()
    pending = fingerprints.select(
        "fingerprint",
        F.lit(0).cast("bigint").alias("mask"),
        F.lit(_blocks(-1, max_distance + 1)).alias("blocks"),
    )

    @F.arrow_udf("array<bigint>")
    def split_bits(varying_bits: pa.Array) -> pa.Array:
        return pa.array(
            [_blocks(bits, max_distance + 1) for bits in varying_bits.to_pylist()],
            pa.list_(pa.int64()),
        )

    while True:
        mask = F.col("mask").bitwiseOR(F.col("block"))
        bucketed = pending.withColumn("block", F.explode("blocks")).select(
            "fingerprint",
            mask.alias("mask"),
            mask.bitwiseAND(F.col("fingerprint")).alias("pattern"),
        )
        varying_bits = F.bit_or("fingerprint").bitwiseXOR(F.bit_and("fingerprint"))
        bucket_stats = bucketed.groupBy(*bucket_keys).agg(
            F.count("*").alias("size"), varying_bits.alias("varying")
        )
        should_split = (F.col("size") > max_bucket) & (
            F.bit_count("varying") > max_distance
        )
        oversized = materialize(
            bucket_stats.where(should_split).select(*bucket_keys, "varying")
        )
        num_tasks = max(
            shuffle_partitions(fingerprints.sparkSession),
            math.ceil(row_count / max_bucket),
        )
        if oversized.isEmpty():
            yield _search_buckets(bucketed, num_tasks, max_distance)
            return
        bucketed = materialize(
            lookup_join(
                bucketed,
                oversized.select(*bucket_keys, split_bits("varying").alias("blocks")),
                bucket_keys,
            )
        )
        yield _search_buckets(
            bucketed.where(F.col("blocks").isNull()), num_tasks, max_distance
        )
        pending = bucketed.where(F.col("blocks").isNotNull()).distinct()
        row_count = pending.count()


def _blocks(bits: int, num_blocks: int) -> list[int]:
    """Split the set bits into ``num_blocks`` masks of roughly equal size, returned as signed integers."""
    bit_masks = np.uint64(1) << np.arange(_BITS, dtype=np.uint64)
    set_bits = bit_masks[bit_masks & np.uint64(bits % (1 << _BITS)) != 0].view(np.int64)
    return [
        int(np.bitwise_or.reduce(block))
        for block in np.array_split(set_bits, num_blocks)
    ]


def _search_buckets(
    bucketed: DataFrame, num_tasks: int, max_distance: int
) -> DataFrame:
    """Find edges within buckets. Small buckets with the same mask share an index to avoid a Python call per bucket."""

    def find_edges(group: pa.Table) -> pa.Table:
        distinct = np.unique(group["fingerprint"].to_numpy()).view(np.uint64)
        index = GrayIndex(distinct, group["mask"][0].as_py() % (1 << _BITS))
        src = index.fingerprints.view(np.int64)
        dst = index.representatives(max_distance).view(np.int64)
        return pa.table({"fingerprint": src[src != dst], "other": dst[src != dst]})

    partitioned = bucketed.select(
        "fingerprint",
        "mask",
        F.pmod(F.xxhash64("pattern"), F.lit(num_tasks)).alias("task"),
    )
    return partitioned.groupBy("mask", "task").applyInArrow(
        find_edges, "fingerprint bigint, other bigint"
    )
