"""Detect benchmark contamination in training documents.

Benchmark items are indexed by word trigram with BM25 weights. Each document passage is run as a
query, and block-max WAND retrieves the items that reach their score threshold. An item's threshold
is a lower bound on the best passage score of any document that leaks it, so retrieval has no false
negatives. Candidates are then verified against the full document. Matching ignores case,
punctuation and whitespace.
"""

import math
from bisect import bisect_left
from collections.abc import Callable, Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flatscope.llm.batches import map_text_batches, iter_text_slices
from flatscope.llm.bm25 import InvertedIndex, term_weights
from flatscope.llm.features import Hashes, Vocabulary, normalized_words, ngram_hashes
from flatscope.operators.columns import union_by_name
from flatscope.session import create_local_df
from flatscope.storage.scratch import materialize

TERM_WORDS = 3

# Stride in words. Passages are two strides long, so every excerpt fits entirely within one passage.
PASSAGE_STRIDE = 64

# Weights are normalized so that each item's threshold is 1; the epsilon absorbs floating-point error.
_THRESHOLD = 1 - 1e-9

_LEAKS_SCHEMA = "doc_id bigint, item_id bigint, bm25 double, question_overlap double, answer_overlap double, excerpt boolean"


class LeakCriteria(NamedTuple):
    """Thresholds for deciding whether a document leaks a benchmark item.

    A document leaks an item if it contains ``excerpt_words`` consecutive words of it, or reaches
    ``min_overlap`` on either the question or the full item. Overlap is the fraction of words covered
    by n-grams of length ``run_words`` that also occur in the document.

    A question shorter than ``run_words`` only counts together with its answer, and the two must be
    contiguous if both have fewer than three words. Items shorter than ``run_words`` are ignored.

    If the question matches only partially but the answer reaches ``min_overlap``, each matched answer
    word offsets one missing question word. A short answer such as "yes" therefore contributes little.
    """

    excerpt_words: int = 13
    run_words: int = 5
    min_overlap: float = 0.7


def split_question_answer(text: Column) -> tuple[Column, Column]:
    """Split an item at ``Answer:``, falling back to the last question mark, then to the last quarter of its words."""
    answer_pattern = r"(?i)\banswer\s*:"
    words = F.split(F.trim(text), r"\s+")
    split_at = F.ceil(F.size(words) * 0.75).cast("int")
    parts = (
        F.when(text.rlike(answer_pattern), F.split(text, f"(?={answer_pattern})", 2))
        .when(text.contains("?"), F.split(text, r"\?(?=[^?]*$)", 2))
        .otherwise(
            F.array(
                *(
                    F.array_join(F.slice(words, start, split_at), " ")
                    for start in (F.lit(1), split_at + 1)
                )
            )
        )
    )
    return F.get(parts, 0).alias("question"), F.get(parts, 1).alias("answer")


def find_leaks(
    documents: DataFrame,
    items: DataFrame,
    criteria: LeakCriteria = LeakCriteria(),
    index_words: int = 1_000_000,
) -> DataFrame:
    """Return one row for each pair of a document and a leaked item from ``items`` (item_id, question, answer).

    The output has ``doc_id``, ``item_id``, ``bm25`` (the best passage score), ``question_overlap``,
    ``answer_overlap`` and ``excerpt`` (whether a verbatim excerpt matched). Document text is never
    shuffled. Items are broadcast in index shards of about ``index_words`` words; each additional
    shard costs another pass over the documents but does not change the result.

    Null texts, questions and answers are treated as empty, and an empty part has an overlap of 0.
    Items are deduplicated, but duplicate documents are each reported. Other columns are ignored.
    """
    if not TERM_WORDS <= criteria.run_words <= criteria.excerpt_words <= PASSAGE_STRIDE:
        raise ValueError(
            f"Runs and excerpts must have {TERM_WORDS} to {PASSAGE_STRIDE} words, in this order."
        )
    items = materialize(_hash_items(items).where(F.size("words") >= criteria.run_words))
    n_items, n_terms = items.select(F.count("*"), F.sum(F.size("terms"))).first()
    if not n_items:
        return create_local_df(documents.sparkSession, [], _LEAKS_SCHEMA)
    n_shards = math.ceil(n_terms / index_words)
    items = items.withColumn(
        "part", F.pmod(F.xxhash64("item_id", "words"), F.lit(n_shards))
    )
    term_stats = items.select(
        "part", F.explode(F.array_distinct("terms")).alias("term")
    ).groupBy("term")
    term_stats = materialize(
        term_stats.agg(
            F.count("*").alias("holders"), F.collect_set("part").alias("parts")
        )
    )
    texts = documents.select(
        F.col("doc_id").cast("bigint").alias("doc_id"),
        F.col("text").cast("string").alias("text"),
    )

    leak_dfs = []
    for shard in range(n_shards):
        shard_items = items.where(F.col("part") == shard).toArrow()
        if shard_items.num_rows:
            stats = (
                term_stats.where(F.array_contains("parts", shard))
                .select("term", "holders")
                .toArrow()
            )
            leak_dfs.append(
                _search_index(
                    texts,
                    _BenchmarkIndex(
                        shard_items, stats, n_items, n_terms / n_items, criteria
                    ),
                )
            )
    return union_by_name(leak_dfs)


def contamination_report(documents: DataFrame, leaks: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, ``leaked_items`` and the top-scoring leak for each document row.

    The leak columns are null for clean documents, and ties go to the lowest ``item_id``. Rows with
    the same ``doc_id``, including null, get the same result.
    """
    detail_cols = leaks.columns[1:]
    top_leak = F.min_by(F.struct(*detail_cols), F.struct(-F.col("bm25"), *detail_cols))
    summary = leaks.groupBy(F.col("doc_id").alias("leaking_id")).agg(
        F.count_distinct(F.struct("item_id")).alias("leaked"), top_leak.alias("best")
    )
    joined = documents.select("doc_id").join(
        summary, F.col("doc_id").eqNullSafe(F.col("leaking_id")), "left"
    )
    status_cols = [
        F.col("leaked").isNotNull().alias("contaminated"),
        F.zeroifnull("leaked").alias("leaked_items"),
    ]
    return joined.select("doc_id", *status_cols, "best.*")


def drop_contaminated(documents: DataFrame, leaks: DataFrame) -> DataFrame:
    """Drop every row whose ``doc_id`` appears in ``leaks``, using a null-safe anti join."""
    contaminated_ids = leaks.select("doc_id")
    return documents.join(
        contaminated_ids,
        documents["doc_id"].eqNullSafe(contaminated_ids["doc_id"]),
        "left_anti",
    )


class _BenchmarkIndex:
    """An inverted index over one shard of benchmark items, with their word hashes for verification."""

    def __init__(
        self,
        items: pa.Table,
        term_stats: pa.Table,
        n_items: int,
        mean_length: float,
        criteria: LeakCriteria,
    ):
        self._evidence = criteria
        self._ids = items["item_id"].to_pylist()
        self._question_lengths = items["question_words"].to_pylist()
        self._words = _to_hashes(items["words"])
        terms = _to_hashes(items["terms"])
        self._vocabulary = Vocabulary(terms.values)
        doc_freqs = term_stats["holders"].to_numpy()[
            np.argsort(term_stats["term"].to_numpy().view(np.uint64))
        ]
        term_ids = Hashes(
            np.searchsorted(self._vocabulary.hashes, terms.values), terms.bounds
        )

        self._thresholds, postings = [], []
        for item, question_len in enumerate(self._question_lengths):
            unique_ids, inverse, term_freqs = np.unique(
                term_ids.of(item), return_inverse=True, return_counts=True
            )
            weights = term_weights(
                term_freqs, doc_freqs[unique_ids], n_items, len(inverse) / mean_length
            )
            self._thresholds.append(
                self._weakest_proof(inverse.tolist(), weights.tolist(), question_len)
            )
            postings.append(
                (
                    unique_ids,
                    np.full(len(unique_ids), item, np.int32),
                    weights / self._thresholds[-1],
                )
            )
        self._index = InvertedIndex(*map(np.concatenate, zip(*postings, strict=True)))

    def leaks(self, texts: pa.Array) -> Iterator[tuple]:
        """Yield one tuple per leak: the index into ``texts``, followed by the leak columns."""
        words = normalized_words(texts).hashes()
        for text_idx, scores in self._retrieve(words.runs(TERM_WORDS)).items():
            doc_ngrams = _Runs(words.of(text_idx))
            for item, score in scores.items():
                if metrics := self._verify(item, doc_ngrams):
                    yield text_idx, self._ids[item], round(
                        score * self._thresholds[item], 6
                    ), *metrics

    def _weakest_proof(
        self, terms: list[int], weights: list[float], question_len: int
    ) -> float:
        """Return a lower bound on the best passage score of any document that leaks the item.

        Matching n-grams may be far apart, each in a separate passage. The bound is therefore the
        lowest cutoff at which the n-grams scoring at or below it jointly meet the leak criteria.
        """
        n_words = len(terms) + TERM_WORDS - 1

        @cache
        def score_ngrams(span: range, length: int) -> np.ndarray:
            n_terms = max(length - TERM_WORDS + 1, 0)
            ngrams = (
                terms[start : start + n_terms]
                for start in span[: len(span) - length + 1]
            )
            return np.array(
                [sum(weights[term] for term in set(ngram)) for ngram in ngrams]
            )

        def meets_criteria(cutoff: float) -> bool:
            return bool(
                _verify_leak(
                    self._evidence,
                    n_words,
                    question_len,
                    lambda *spec: score_ngrams(*spec) <= cutoff,
                )
            )

        ngram_specs = _ngram_spans(self._evidence, n_words, question_len)
        cutoffs = sorted(
            {
                score
                for spec in ngram_specs
                for score in score_ngrams(*spec).tolist()
                if score
            }
        )
        return cutoffs[bisect_left(cutoffs, True, key=meets_criteria)]

    def _retrieve(self, terms: Hashes) -> dict[int, dict[int, float]]:
        """Return the best passage score, keyed by text index and then by candidate item."""
        positions, term_ids = self._vocabulary.find(terms.values)
        text_indices = np.searchsorted(terms.bounds, positions, "right") - 1
        strides = (positions - terms.bounds[text_indices]) // PASSAGE_STRIDE
        # A passage is identified by the offset of its first term. Each term falls in at most two passages.
        starts = terms.bounds[text_indices] + PASSAGE_STRIDE * np.stack(
            [strides, np.maximum(strides - 1, 0)]
        )
        passages, term_ids = np.divmod(
            np.unique(starts * len(self._vocabulary) + term_ids), len(self._vocabulary)
        )
        queries = Hashes(
            term_ids,
            np.append(np.flatnonzero(np.diff(passages, prepend=-1)), len(passages)),
        )

        candidates = {}
        # Vectorize the first WAND step across passages: most have no pivot and are pruned here.
        for query in np.flatnonzero(
            queries.totals(self._index.term_maxima[term_ids]) >= _THRESHOLD
        ):
            text_idx = (
                int(
                    np.searchsorted(
                        terms.bounds, passages[queries.bounds[query]], "right"
                    )
                )
                - 1
            )
            for item, score in self._index.search(
                queries.of(query).tolist(), _THRESHOLD
            ).items():
                scores = candidates.setdefault(text_idx, {})
                scores[item] = max(score, scores.get(item, 0.0))
        return candidates

    def _verify(
        self, item: int, doc_ngrams: "_Runs"
    ) -> tuple[float, float, bool] | None:
        words = self._words.of(item)

        def match_ngrams(span: range, length: int) -> np.ndarray:
            return doc_ngrams.has(words[span.start : span.stop], length)

        return _verify_leak(
            self._evidence, len(words), self._question_lengths[item], match_ngrams
        )


class _Runs:
    """The word n-gram hashes of one document, lazily sorted and cached per n-gram length."""

    def __init__(self, words: np.ndarray):
        self._words = words
        self._by_length = {}

    def has(self, words: np.ndarray, length: int) -> np.ndarray:
        """Return a boolean mask of the n-grams in ``words`` that also occur in the document."""
        if length not in self._by_length:
            self._by_length[length] = np.sort(ngram_hashes(self._words, length))
        doc_hashes = self._by_length[length]
        query_hashes = ngram_hashes(words, length)
        return np.searchsorted(doc_hashes, query_hashes, "right") > np.searchsorted(
            doc_hashes, query_hashes
        )


def _ngram_spans(
    criteria: LeakCriteria, n_words: int, question_len: int
) -> list[tuple[range, int]]:
    """Return (word span, n-gram length) for the question, answer, full-item and excerpt checks.

    A span shorter than its n-gram length is treated as a single n-gram.
    """
    specs = [
        (span, criteria.run_words)
        for span in (range(question_len), range(question_len, n_words), range(n_words))
    ]
    return [
        (span, min(length, len(span)))
        for span, length in [*specs, (range(n_words), criteria.excerpt_words)]
    ]


def _verify_leak(
    criteria: LeakCriteria,
    n_words: int,
    question_len: int,
    match_ngrams: Callable[[range, int], np.ndarray],
) -> tuple[float, float, bool] | None:
    """Return (question overlap, answer overlap, has excerpt) if the matches meet the leak criteria, else None.

    The check is monotonic: additional matches never turn a leak into a non-leak.
    """
    question_hits, answer_hits, item_hits, excerpt_hits = (
        (
            np.convolve(match_ngrams(span, length), np.ones(length, int))
            if span
            else np.empty(0)
        )
        for span, length in _ngram_spans(criteria, n_words, question_len)
    )
    question_overlap = _coverage_ratio(question_hits)
    answer_overlap = _coverage_ratio(answer_hits)
    has_excerpt = bool(excerpt_hits.any())
    has_answer = (
        answer_overlap >= criteria.min_overlap
        and max(question_len, n_words - question_len) >= TERM_WORDS
    )
    is_leak = (
        has_excerpt
        or _coverage_ratio(item_hits) >= criteria.min_overlap
        or (
            question_overlap >= criteria.min_overlap
            and (question_len >= criteria.run_words or has_answer)
        )
        or (
            question_overlap > 0
            and has_answer
            and np.count_nonzero(item_hits) / question_len >= criteria.min_overlap
        )
    )
    return (question_overlap, answer_overlap, has_excerpt) if is_leak else None


def _coverage_ratio(hits: np.ndarray) -> float:
    return float(np.count_nonzero(hits) / max(len(hits), 1))


def _hash_items(items: DataFrame) -> DataFrame:
    def hash_ngrams(text: Column, length: int) -> Column:
        def hash_batch(texts: pa.Array) -> pa.Array:
            values, bounds = normalized_words(texts).hashes().runs(length)
            return pa.ListArray.from_arrays(bounds, values.view(np.int64))

        return map_text_batches(text, hash_batch, "array<bigint>")

    full_text = F.concat_ws(" ", "question", "answer")
    distinct_items = items.select(
        F.col("item_id").cast("bigint").alias("item_id"), "question", "answer"
    ).distinct()
    return distinct_items.select(
        "item_id",
        F.size(hash_ngrams(F.col("question"), 1)).alias("question_words"),
        hash_ngrams(full_text, 1).alias("words"),
        hash_ngrams(full_text, TERM_WORDS).alias("terms"),
    )


def _to_hashes(hash_lists: pa.ChunkedArray) -> Hashes:
    hash_lists = hash_lists.combine_chunks()
    return Hashes(
        hash_lists.values.to_numpy().view(np.uint64), hash_lists.offsets.to_numpy()
    )


def _search_index(texts: DataFrame, index: _BenchmarkIndex) -> DataFrame:
    """Search one index shard and materialize its leaks, so that no task holds two shards in memory."""
    names = [column.split()[0] for column in _LEAKS_SCHEMA.split(",")]
    types = [
        pa.int64(),
        pa.int64(),
        pa.float64(),
        pa.float64(),
        pa.float64(),
        pa.bool_(),
    ]

    def search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leaks = [
                (batch["doc_id"][rows.start + text_idx].as_py(), *leak_fields)
                for rows, text_slice in iter_text_slices(batch["text"])
                for text_idx, *leak_fields in index.leaks(text_slice)
            ]
            if leaks:
                yield pa.record_batch(
                    list(map(pa.array, zip(*leaks, strict=True), types)), names
                )

    return materialize(texts.mapInArrow(search_batches, _LEAKS_SCHEMA))
