import os
import pickle
import subprocess
import sys
import zlib
from collections import Counter
from itertools import accumulate, groupby, pairwise
from textwrap import dedent

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import cloudpickle
from tokenizers import Tokenizer

from flatscope.llm import packing, tokens
from flatscope.llm.packing import PackingCosts, find_optimal_cuts, pack_documents
from flatscope.llm.queries import packed_pieces
from flatscope.llm.stages import read_table
from flatscope.llm.tokens import DEFAULT_TOKENIZER, ID_TYPE, Encoder
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_documents,
    create_edge_case_documents,
    prose,
    create_documents_df,
)
from tests.support import to_sorted_tuples

EDGE_CASE_FRAGMENTS = [
    *"ab Z9.,!'\n\t\ré…\x1c\x85\xa0  　漢😀",
    "'s",
    "'ll",
    "  ",
    "\n\n",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    )
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encoder(spark):
    return Encoder.load(spark)


def validate_and_sort_pieces(pieces_df, max_length: int) -> list:
    """Return pieces sorted by sequence and offset, asserting each sequence is contiguous from 0 and fits max_length."""
    rows = sorted(
        pieces_df.collect(), key=lambda piece: (piece.sequence_id, piece.offset)
    )
    for _, sequence in groupby(rows, lambda piece: piece.sequence_id):
        offsets, lengths = zip(*((piece.offset, piece.length) for piece in sequence))
        assert (
            list(offsets) == [0, *accumulate(lengths)][:-1]
            and min(lengths) > 0
            and sum(lengths) <= max_length
        )
    return rows


@settings(deadline=None, database=None, max_examples=500)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=25).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_fragment_encoding_matches_full_text_encoding(encoder, ids_of, texts):
    actual = encoder.encode(
        pa.array([text.encode() for text in texts], pa.large_binary())
    )
    assert encoder.by_fragments and [ids.tolist() for ids in actual] == [
        ids_of(text) for text in texts
    ]


def test_encoder_matches_tokenizer_with_cache_collisions_and_two_byte_characters(
    spark, ids_of, monkeypatch
):
    monkeypatch.setattr(tokens, "_MEMO_BITS", 6)
    small_cache_encoder = Encoder.load(spark)
    texts = [
        "{0}. {0} a{0}1 {0}{0}b\n{0}s-".format(chr(code_point)).encode()
        for code_point in range(0x900)
    ]
    texts += [prose(seed).encode() for seed in range(20)] + [
        b" " + b"q" * size + b"\0" * 3 for size in range(30)
    ]
    # Synthetic corrupt input: invalid UTF-8 bytes.
    texts.append(b"cut \xc3 off \xff\xfe")
    for _ in range(2):
        actual = small_cache_encoder.encode(pa.array(texts, pa.large_binary()))
        assert [ids.tolist() for ids in actual] == [
            ids_of(text.decode(errors="replace")) for text in texts
        ]


def test_encoder_runs_on_worker_without_flatscope_installed(spark, ids_of, tmp_path):
    fresh_encoder = Encoder.load(spark)
    # Spark serializes tasks with cloudpickle, but broadcast values with plain pickle.
    payload = cloudpickle.dumps(fresh_encoder._replace(shared=None)) + pickle.dumps(
        fresh_encoder.shared.value
    )
    worker_script = """
        import pickle, sys, types, pyarrow
        sys.modules["flatscope"] = None
        encoder, value = pickle.load(sys.stdin.buffer), pickle.load(sys.stdin.buffer)
        texts = pyarrow.array([b"Two words."], pyarrow.large_binary())
        print(encoder._replace(shared=types.SimpleNamespace(value=value)).encode(texts)[0].tolist())
    """
    result = subprocess.run(
        [sys.executable, "-c", dedent(worker_script)],
        input=payload,
        cwd=tmp_path,
        capture_output=True,
    )
    assert result.stdout.decode().strip() == str(
        ids_of("Two words.")
    ), result.stderr.decode()


def test_other_tokenizer_types_fall_back_to_full_text_encoding(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    (actual,) = Encoder.load(spark, path).encode(
        pa.array([b"Two Words."], pa.large_binary())
    )
    assert (
        actual.tolist()
        == Tokenizer.from_file(path).encode("Two Words.", add_special_tokens=False).ids
    )


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.tuples(st.integers(1, 10), st.sampled_from([0, 2, 7, 30])),
        min_size=1,
        max_size=40,
    )
)
def test_find_optimal_cuts_minimizes_padding_plus_penalty(steps):
    positions = [0, *accumulate(gap for gap, _ in steps)]
    penalties = [0, *(penalty for _, penalty in steps)]
    penalty_at = dict(zip(positions, penalties))
    min_cost = {0: 0}
    for end in positions[1:]:
        min_cost[end] = penalty_at[end] + min(
            min_cost[start] + 10 - (end - start)
            for start in min_cost
            if end - start <= 10
        )
    windows = list(pairwise(find_optimal_cuts(positions, penalties, 10)))
    assert (
        windows[0][0] == 0
        and windows[-1][1] == positions[-1]
        and all(end - start <= 10 for start, end in windows)
    )
    assert (
        sum(10 - (end - start) + penalty_at[end] for start, end in windows)
        == min_cost[positions[-1]]
    )


def test_packing_preserves_tokens_and_order_for_edge_case_rows(
    spark, ids_of, monkeypatch
):
    monkeypatch.setattr(packing, "RUN_TOKENS", 500)
    pieces = validate_and_sort_pieces(
        pack_documents(
            create_edge_case_documents(spark), costs=PackingCosts(length=100)
        ),
        100,
    )
    sorted_rows = sorted(
        EDGE_CASE_ROWS, key=lambda row: (row[0] is not None, row[0], row[1] or "")
    )
    expected = [
        (doc_id, *token)
        for doc_id, text in sorted_rows
        for token in enumerate([*ids_of(text), 0])
    ]
    pieces_with_ids = (
        (piece, np.frombuffer(piece.ids, ID_TYPE).tolist()) for piece in pieces
    )
    assert [
        (piece.doc_id, *token)
        for piece, ids in pieces_with_ids
        for token in enumerate(ids, piece.start)
    ] == expected


def test_splits_at_sentence_boundaries_when_available(spark, ids_of):
    docs_df = make_documents(
        spark, ["One two three four five six. " * 30, "word " * 200]
    )
    pieces = validate_and_sort_pieces(
        pack_documents(docs_df, costs=PackingCosts(length=32)), 32
    )
    non_final_pieces = [
        piece
        for piece in pieces
        if piece.doc_id == 0 and piece.start + piece.length < piece.doc_tokens
    ]
    assert {
        int(np.frombuffer(piece.ids, ID_TYPE)[-1]) for piece in non_final_pieces
    } == set(ids_of("."))
    assert (
        sum(piece.length for piece in pieces if piece.doc_id == 1)
        == len(ids_of("word " * 200)) + 1
    )


def test_ranges_preserve_order_regardless_of_partitioning(spark):
    docs_df = make_documents(spark, [prose(seed, 30) for seed in range(200)])
    pieces = validate_and_sort_pieces(pack_documents(docs_df, range_documents=16), 1024)
    assert [piece.doc_id for piece in pieces] == sorted(
        piece.doc_id for piece in pieces
    )
    assert len({piece.sequence_id >> 32 for piece in pieces}) > 5
    assert (
        validate_and_sort_pieces(
            pack_documents(docs_df.repartition(5), range_documents=16), 1024
        )
        == pieces
    )


def test_skewed_doc_ids_are_distributed_across_ranges_in_order(spark, ids_of):
    doc_ids = [None] * 100 + list(range(50)) + [50] * 100 + list(range(51, 100))
    rows = [(doc_id, prose(seed, 5)) for seed, doc_id in enumerate(doc_ids)]
    pieces = validate_and_sort_pieces(
        pack_documents(create_documents_df(spark, rows), range_documents=16), 1024
    )
    first_pieces = [piece for piece in pieces if piece.start == 0]
    assert [piece.doc_id for piece in first_pieces] == doc_ids
    assert (
        max(
            Counter(
                (piece.doc_id, piece.sequence_id >> 32) for piece in first_pieces
            ).values()
        )
        <= 32
    )
    assert sum(piece.length for piece in pieces) == sum(
        len(ids_of(text)) + 1 for _, text in rows
    )


def test_empty_input_returns_no_pieces(spark):
    assert pack_documents(make_documents(spark, [])).count() == 0


def test_query_packs_all_tokens_with_low_padding(spark, small_input, ids_of):
    documents = to_sorted_tuples(
        read_table(spark, small_input, "documents"), "doc_id", "text"
    )
    token_ids = {
        doc_id: np.array([*ids_of(text), 0], ID_TYPE) for doc_id, text in documents
    }
    pieces = validate_and_sort_pieces(packed_pieces(spark, small_input), 1024)
    for piece in pieces:
        assert piece.ids_crc32 == zlib.crc32(
            token_ids[piece.doc_id][piece.start : piece.start + piece.length].tobytes()
        )
        assert piece.doc_tokens == len(token_ids[piece.doc_id])
    packed_token_count = sum(piece.length for piece in pieces)
    assert (
        packed_token_count
        == sum(map(len, token_ids.values()))
        > 0.97 * 1024 * len({piece.sequence_id for piece in pieces})
    )
