"""Pack documents, in order, into fixed-length training sequences.

The documents are concatenated into one token stream. Dynamic programming selects the cut points
that minimize the padding plus the penalties for cuts inside a document.
"""

from collections import deque
from collections.abc import Iterable, Iterator
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flatscope.llm.batches import iter_text_slices
from flatscope.llm.tokens import ID_TYPE, Encoder
from flatscope.operators.sizing import shuffle_partitions

# Document id ranges are packed in parallel. Past this limit, ranges grow in size instead of in number.
MAX_RANGES = 100_000

# Each range is packed in runs of about this many tokens to bound task memory.
RUN_TOKENS = 4 << 20

_SAMPLES_PER_RANGE = 8
_SEQUENCE_BITS = 32
_ENCODE_BATCH_BYTES = 4 << 20

# A sentence longer than this threshold or the sequence length gets candidate cuts at a fixed step.
_LONG_SENTENCE_TOKENS = 128
_FORCED_CUT_STEP = 8

_PIECES_SCHEMA = "doc_id bigint, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, offset bigint, ids binary"


class PackingCosts(NamedTuple):
    """Sequence length and the penalties for cutting between or inside sentences, in padding tokens."""

    length: int = 1024
    between_sentences: int = 8
    inside_sentence: int = 48


class _Document(NamedTuple):
    id_range: int
    doc_id: int | None
    ids: np.ndarray
    sentence_ends: np.ndarray


def pack_documents(
    documents: DataFrame,
    tokenizer_path: str | None = None,
    costs: PackingCosts = PackingCosts(),
    eos_token_id: int = 0,
    range_documents: int = 1024,
) -> DataFrame:
    """Pack documents into sequences and return one row per document piece. Every token is in exactly one piece.

    A piece has a ``doc_id``, its ``start`` and ``length`` within the document's ``doc_tokens``, its
    ``sequence_id`` and ``offset`` in that sequence, and its token ``ids`` as little-endian 32-bit integers.
    Sorting by ``sequence_id`` (not contiguous) and ``offset`` yields the documents in ``doc_id`` order,
    each followed by ``eos_token_id``. Cuts are optimal within each run of about ``range_documents``
    documents and do not depend on the partitioning.

    A null text is treated as empty and yields only ``eos_token_id``. Duplicate rows are all packed, rows
    with the same id are ordered by text, and null ids come first. A skewed id with more rows than a run is
    salted across several runs by text hash. Columns other than ``doc_id`` and ``text`` are ignored.
    """
    spark = documents.sparkSession
    encoder = Encoder.load(spark, tokenizer_path)
    rows = documents.select(
        F.col("doc_id").cast("bigint").alias("doc_id"),
        F.col("text").cast("string").alias("text"),
    )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for id_range, group in groupby(
            _tokenize_documents(batches, encoder, eos_token_id),
            lambda document: document.id_range,
        ):
            next_sequence_id = id_range << _SEQUENCE_BITS
            for run in _group_into_runs(group):
                pieces = _pack_run(run, costs, next_sequence_id)
                next_sequence_id = pieces["sequence_id"][-1].as_py() + 1
                yield pieces

    return (
        rows.withColumn("id_range", _id_range(rows, range_documents))
        .repartitionById(shuffle_partitions(spark), "id_range")
        .sortWithinPartitions("id_range", "doc_id", "text")
        .mapInArrow(pack_partition, _PIECES_SCHEMA)
    )


def find_optimal_cuts(
    places: list[int], penalties: list[int], length: int
) -> list[int]:
    """Return the cuts, from the first of ``places`` to the last, that minimize padding plus penalties.

    The token count is fixed, so each additional sequence adds ``length`` to the padding. The best
    previous cut is therefore a sliding-window minimum, found at the head of a monotonic queue.
    ``places`` must be ascending, with adjacent positions at most ``length`` apart.
    """
    min_cost = [0] * len(places)
    predecessors = [0] * len(places)
    reachable = deque([0])
    for cut in range(1, len(places)):
        window_start = places[cut] - length
        while places[reachable[0]] < window_start:
            reachable.popleft()
        predecessors[cut] = best_previous = reachable[0]
        min_cost[cut] = total_cost = min_cost[best_previous] + length + penalties[cut]
        while min_cost[reachable[-1]] >= total_cost:
            reachable.pop()
        reachable.append(cut)
    cut_indices = [len(places) - 1]
    while cut_indices[-1]:
        cut_indices.append(predecessors[cut_indices[-1]])
    return [places[cut] for cut in reversed(cut_indices)]


def _id_range(rows: DataFrame, range_documents: int) -> Column:
    """Return each row's range index. Boundaries are sampled from the ids by hash, so they are deterministic.

    A skewed id adds one boundary per range that it fills, and its rows are salted across those ranges.
    Sampled and skew boundaries are each limited to roughly ``MAX_RANGES``.
    """
    range_size = max(range_documents, rows.count() // MAX_RANGES)
    key = F.coalesce("doc_id", F.lit(np.iinfo(np.int64).min)).alias("doc_id")
    is_sampled = (
        F.pmod(F.xxhash64("doc_id"), F.lit(max(range_size // _SAMPLES_PER_RANGE, 1)))
        == 0
    )
    candidates = (
        rows.groupBy(key)
        .count()
        .where(is_sampled | (F.col("count") > range_size))
        .toArrow()
        .sort_by("doc_id")
    )
    candidate_ids = candidates["doc_id"].to_numpy()
    counts = candidates["count"].to_numpy()
    skewed_ids = np.repeat(candidate_ids, (counts - 1) // range_size)
    boundaries = np.sort(
        np.concatenate(
            [candidate_ids[_SAMPLES_PER_RANGE::_SAMPLES_PER_RANGE], skewed_ids]
        )
    )

    @F.arrow_udf("int")
    def assign_range(keys: pa.Array, salts: pa.Array) -> pa.Array:
        ids = keys.to_numpy()
        ranges_per_id = (
            np.searchsorted(skewed_ids, ids, "right")
            - np.searchsorted(skewed_ids, ids)
            + 1
        )
        return pa.array(
            np.searchsorted(boundaries, ids, "right")
            - salts.to_numpy() % ranges_per_id,
            pa.int32(),
        )

    return assign_range(key, F.xxhash64("text"))


def _tokenize_documents(
    batches: Iterator[pa.RecordBatch], encoder: Encoder, eos_token_id: int
) -> Iterator[_Document]:
    eos = np.array([eos_token_id], ID_TYPE)
    for batch in batches:
        for row_slice, texts in iter_text_slices(batch["text"], _ENCODE_BATCH_BYTES):
            keys = zip(
                batch["id_range"][row_slice].to_pylist(),
                batch["doc_id"][row_slice].to_pylist(),
                strict=True,
            )
            for key, token_ids in zip(keys, encoder.encode(texts), strict=True):
                yield _Document(
                    *key,
                    np.concatenate([token_ids, eos]),
                    encoder.sentence_ends(token_ids),
                )


def _group_into_runs(documents: Iterable[_Document]) -> Iterator[list[_Document]]:
    run, token_count = [], 0
    for document in documents:
        if token_count >= RUN_TOKENS:
            yield run
            run, token_count = [], 0
        run.append(document)
        token_count += len(document.ids)
    yield run


def _pack_run(
    run: list[_Document], costs: PackingCosts, first_sequence_id: int
) -> pa.RecordBatch:
    doc_lengths = np.array([len(document.ids) for document in run])
    doc_bounds = np.append(0, np.cumsum(doc_lengths))
    sentence_ends = np.concatenate(
        [start + document.sentence_ends for start, document in zip(doc_bounds, run)]
    )
    cuts = np.array(
        find_optimal_cuts(
            *_candidate_cuts(doc_bounds, sentence_ends, costs), costs.length
        )
    )

    piece_bounds = np.union1d(doc_bounds, cuts)
    starts = piece_bounds[:-1]
    doc_indices, sequence_indices = (
        np.searchsorted(bounds, starts, "right") - 1 for bounds in (doc_bounds, cuts)
    )
    token_stream = np.concatenate([document.ids for document in run])
    return pa.record_batch(
        {
            "doc_id": pa.array([document.doc_id for document in run], pa.int64()).take(
                doc_indices
            ),
            "start": starts - doc_bounds[doc_indices],
            "length": np.diff(piece_bounds),
            "doc_tokens": doc_lengths[doc_indices],
            "sequence_id": first_sequence_id + sequence_indices,
            "offset": starts - cuts[sequence_indices],
            "ids": pa.array(
                [piece.tobytes() for piece in np.split(token_stream, starts[1:])],
                pa.binary(),
            ),
        }
    )


def _candidate_cuts(
    doc_bounds: np.ndarray, sentence_ends: np.ndarray, costs: PackingCosts
) -> tuple[list[int], list[int]]:
    """Return the candidate cut positions in ascending order, and the penalty of each."""
    natural_cuts = np.sort(np.concatenate([doc_bounds, sentence_ends]))
    step = min(_FORCED_CUT_STEP, costs.length)
    long_sentences = np.flatnonzero(
        np.diff(natural_cuts) > min(_LONG_SENTENCE_TOKENS, costs.length)
    )
    forced_cuts = [
        np.arange(natural_cuts[i] + step, natural_cuts[i + 1], step)
        for i in long_sentences
    ]
    positions = np.concatenate([doc_bounds, sentence_ends, *forced_cuts])
    cut_counts = [
        len(doc_bounds),
        len(sentence_ends),
        len(positions) - len(natural_cuts),
    ]
    penalties = np.repeat(
        [0, costs.between_sentences, costs.inside_sentence], cut_counts
    )
    order = np.argsort(positions, kind="stable")
    return positions[order].tolist(), penalties[order].tolist()
