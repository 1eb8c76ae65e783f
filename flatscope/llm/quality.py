"""A quality classifier based on learned subword embeddings.

Every word, word bigram and character n-gram is hashed to an embedding. A document is represented by
its mean embedding, which a softmax layer maps to the probabilities of low and high quality.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flatscope.llm.batches import map_text_batches, iter_text_slices
from flatscope.llm.features import Characters, Hashes, Words
from flatscope.llm.sampling import labelled_sample

GRAM_LENGTHS = range(2, 5)

_BUCKET_BITS = 18

# Bag of features for a training text: its distinct hash buckets and their relative frequencies.
_Bag = tuple[np.ndarray, np.ndarray]


class QualityModel(NamedTuple):
    """One embedding per hash bucket, and the softmax layer's weights and biases for labels 0 and 1."""

    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    def score(self, text: Column) -> Column:
        """Return the probability of label 1 for the full text. A null text is treated as empty."""
        # Averaging commutes with the output layer, so tasks need only one scalar per bucket.
        margins = self.embeddings @ (self.output[1] - self.output[0])
        bias = float(self.bias[1] - self.bias[0])

        def score_batch(texts: pa.Array) -> pa.Array:
            margin_sums = np.zeros(len(texts))
            feature_counts = np.zeros(len(texts))
            for buckets in _hash_subwords(texts):
                margin_sums += buckets.totals(margins[buckets.values])
                feature_counts += buckets.counts()
            return pa.array(
                0.5 + 0.5 * np.tanh((margin_sums / feature_counts + bias) / 2)
            )

        return map_text_batches(text, score_batch, "double")


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    max_rows: int = 4096,
    max_bytes: int = 16 << 20,
    dimensions: int = 8,
    epochs: int = 6,
    learning_rate: float = 0.05,
    seed: int = 0,
) -> QualityModel:
    """Train on ``labels`` (doc_id, label 0 or 1) using a uniform sample of full texts.

    The sample is limited to ``max_rows`` rows and ``max_bytes`` of text. Null labels and labels
    without a matching document are ignored. With no training data, every text scores 0.5.
    """
    sample = labelled_sample(
        documents, labels.where(F.col("label").isin(0, 1)), max_rows
    )
    rows = (
        _limit_sample_bytes(sample, max_bytes)
        .toArrow()
        .sort_by([("doc_id", "ascending"), ("label", "ascending")])
    )
    bags = [
        bag
        for _, texts in iter_text_slices(rows["text"].combine_chunks())
        for bag in _iter_feature_bags(texts)
    ]
    return _fit_sgd(
        bags,
        [int(label) for label in rows["label"].to_pylist()],
        dimensions,
        epochs,
        learning_rate,
        seed,
    )


def with_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Add or replace a ``score`` column with the quality of each ``text``. Identical texts get the same score."""
    return documents.withColumn("score", model.score(F.col("text")))


def filter_by_quality(
    documents: DataFrame, model: QualityModel, min_score: float = 0.5
) -> DataFrame:
    """Return the rows whose text scores at least ``min_score``, with their columns unchanged."""
    return documents.where(model.score(F.col("text")) >= min_score)


def _hash_subwords(texts: pa.Array) -> Iterator[Hashes]:
    """Yield the hash buckets of each feature type. Case and punctuation are kept as strong quality signals."""
    characters = Characters.of(texts)
    for ngrams in characters.grams(GRAM_LENGTHS):
        yield ngrams.buckets(_BUCKET_BITS)
    words = Words(characters).hashes()
    yield words.buckets(_BUCKET_BITS)
    yield words.runs(2).buckets(_BUCKET_BITS)
    # Consecutive duplicate words also map to bucket 0, so repetition is detected even for unseen words.
    text_indices = words.owners()
    repeat_positions = np.flatnonzero(
        (words.values[1:] == words.values[:-1])
        & (text_indices[1:] == text_indices[:-1])
    )
    yield Hashes(
        np.zeros(len(repeat_positions), np.intp),
        np.searchsorted(repeat_positions, words.bounds),
    )


def _iter_feature_bags(texts: pa.Array) -> Iterator[_Bag]:
    feature_groups = list(_hash_subwords(texts))
    for i in range(len(texts)):
        buckets, counts = np.unique(
            np.concatenate([group.of(i) for group in feature_groups]),
            return_counts=True,
        )
        yield buckets.astype(np.int32), (counts / counts.sum()).astype(np.float32)


def _limit_sample_bytes(sample: DataFrame, max_bytes: int) -> DataFrame:
    """Greedily keep texts in ``draw`` order, dropping those that would push the total over ``max_bytes``."""
    excluded_ids, remaining_bytes = [], max_bytes
    for _, doc_id, size in sorted(
        sample.select("draw", "doc_id", F.zeroifnull(F.octet_length("text"))).collect()
    ):
        if size <= remaining_bytes:
            remaining_bytes -= size
        else:
            excluded_ids.append(doc_id)
    return sample.where(~F.col("doc_id").isin(excluded_ids))


def _fit_sgd(
    bags: list[_Bag],
    labels: list[int],
    dimensions: int,
    epochs: int,
    learning_rate: float,
    seed: int,
) -> QualityModel:
    """Minimize cross-entropy with SGD, using one text per step and a learning rate that decays linearly to zero."""
    rng = np.random.default_rng(seed)
    embeddings = np.zeros((1 << _BUCKET_BITS, dimensions), np.float32)
    weights = np.linalg.qr(rng.normal(size=(dimensions, 2)))[0].T.astype(np.float32)
    bias = np.zeros(2, np.float32)
    order = np.concatenate([rng.permutation(len(bags)) for _ in range(epochs)])
    for i, rate in zip(
        order,
        np.linspace(learning_rate, 0, len(order), endpoint=False).tolist(),
        strict=True,
    ):
        buckets, frequencies = bags[i]
        vectors = embeddings.take(buckets, axis=0)
        mean_embedding = frequencies @ vectors
        logits = weights @ mean_embedding + bias
        error = np.exp(logits - np.logaddexp(*logits))
        error[labels[i]] -= 1
        # Divide by the squared norm of the frequencies so the mean embedding moves equally for long and short texts.
        embeddings[buckets] = vectors - np.outer(
            frequencies, rate / (frequencies @ frequencies) * (error @ weights)
        )
        weights -= rate * np.outer(error, mean_embedding)
        bias -= rate * error
    return QualityModel(embeddings, weights, bias)
