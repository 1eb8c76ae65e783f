import random
import re

import numpy as np
import pytest
import xxhash

from flatscope.llm import gray_index
from flatscope.llm.gray_index import GrayIndex, gray_rank
from flatscope.llm.queries import simhash_groups
from flatscope.llm.simhash import (
    group_fingerprints,
    deduplicate_by_group,
    near_duplicate_groups,
)
from flatscope.llm.stages import read_table
from flatscope.session import create_local_df
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_documents,
    create_edge_case_documents,
    prose,
    create_documents_df,
)
from tests.support import to_sorted_tuples


def plain_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def compute_reference_components(
    fingerprints: list[int], max_distance: int
) -> list[int]:
    labels = list(range(len(fingerprints)))
    for i, fingerprint in enumerate(fingerprints):
        neighbor_labels = {
            labels[j]
            for j in range(i + 1)
            if (fingerprints[j] ^ fingerprint).bit_count() <= max_distance
        }
        if len(neighbor_labels) > 1:
            labels = [
                min(neighbor_labels) if label in neighbor_labels else label
                for label in labels
            ]
    return labels


def generate_clustered_fingerprints(count: int) -> list[int]:
    """Generate fingerprints by random walks that flip up to five bits per step, many from the same centre."""
    rng = random.Random(0)
    fingerprints = [rng.getrandbits(64) for _ in range(30)] + [0, 2**64 - 1]
    while len(fingerprints) < count:
        base = fingerprints[0] if rng.random() < 0.3 else rng.choice(fingerprints)
        fingerprints.append(
            base ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 5)))
        )
    return fingerprints


def test_gray_rank_inverts_gray_code():
    ranks = np.array([0, 1, 2, 3, 1000, 2**63 + 5, 2**64 - 1], np.uint64)
    assert gray_rank(ranks ^ (ranks >> 1)).tolist() == ranks.tolist()


@pytest.mark.parametrize(
    ("count", "required"), [(1, 0), (2, 0), (777, 0), (777, 0xFFFF0000)]
)
def test_index_yields_each_close_pair_once(count, required, monkeypatch):
    monkeypatch.setattr(gray_index, "_MAX_OPEN_SEARCHES", 100)
    index = GrayIndex(
        np.unique(np.array(generate_clustered_fingerprints(777)[-count:], np.uint64)),
        required,
    )
    differing_bits = index.fingerprints[:, None] ^ index.fingerprints
    is_close = np.triu(
        (np.bitwise_count(differing_bits) <= 3)
        & (differing_bits & np.uint64(required) == 0),
        1,
    )
    assert sorted(
        pair for block in index.close_pairs(3) for pair in zip(*block)
    ) == list(zip(*np.nonzero(is_close)))


@pytest.mark.parametrize(
    ("distance", "max_bucket"), [(3, 50_000), (3, 60), (1, 50_000)]
)
def test_groups_match_brute_force_with_and_without_bucket_splitting(
    spark, distance, max_bucket
):
    fingerprints = generate_clustered_fingerprints(500)
    signed_rows = enumerate(np.array(fingerprints, np.uint64).view(np.int64).tolist())
    groups_df = group_fingerprints(
        create_local_df(spark, signed_rows, "doc_id bigint, fingerprint bigint"),
        distance,
        max_bucket,
    )
    assert to_sorted_tuples(groups_df, "doc_id", "component_id") == list(
        enumerate(compute_reference_components(fingerprints, distance))
    )


def test_groups_and_deduplicates_edge_case_rows(spark):
    docs_df = create_edge_case_documents(spark)
    groups_df = near_duplicate_groups(docs_df)
    actual = [
        (row.doc_id, row.fingerprint % 2**64, row.component_id)
        for row in groups_df.collect()
    ]
    expected = [
        (doc_id, plain_fingerprint(text), {2: 1, 3: 1, 8: 7}.get(doc_id, doc_id))
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert sorted(actual, key=str) == sorted(expected, key=str)
    deduplicated_df = deduplicate_by_group(docs_df, groups_df)
    assert [row.doc_id for row in deduplicated_df.orderBy("doc_id").collect()] == [
        None,
        -(2**63),
        1,
        4,
        5,
        6,
        7,
        9,
        10,
        10,
    ]
    assert deduplicated_df.dtypes == docs_df.dtypes


def test_group_with_only_null_ids_keeps_one_row(spark):
    long_text = prose(1, 5000)
    near_duplicates = [
        long_text,
        long_text,
        *(f"{long_text} {prose(seed, 2)}" for seed in range(8)),
    ]
    assert len(set(map(plain_fingerprint, near_duplicates))) > 1
    docs_df = create_documents_df(
        spark,
        [*((None, text) for text in near_duplicates), (None, prose(2)), (7, prose(2))],
    )
    row_without_id, row_with_id = (
        deduplicate_by_group(docs_df, near_duplicate_groups(docs_df))
        .orderBy("doc_id")
        .collect()
    )
    assert row_without_id.text in near_duplicates and row_with_id == (7, prose(2))


def test_empty_input_returns_no_groups(spark):
    assert near_duplicate_groups(make_documents(spark, [])).count() == 0


def test_query_matches_brute_force(spark, small_input):
    doc_ids, texts = zip(
        *to_sorted_tuples(read_table(spark, small_input, "documents"), "doc_id", "text")
    )
    fingerprints = [plain_fingerprint(text) for text in texts]
    expected = [
        (doc_id, f"{value:016x}", doc_ids[root])
        for doc_id, value, root in zip(
            doc_ids, fingerprints, compute_reference_components(fingerprints, 3)
        )
    ]
    assert to_sorted_tuples(simhash_groups(spark, small_input)) == expected
