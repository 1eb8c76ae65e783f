"""Language identification using kernel ridge regression with a string kernel.

Similarity is measured by the normalized blended-spectrum presence kernel: the cosine similarity of
two texts' sets of character n-grams, pooled across lengths. The Nystroem approximation restricts
the regression to the span of a few landmark texts, and each language is fitted one-vs-rest.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flatscope.llm.batches import map_text_batches
from flatscope.llm.features import Characters
from flatscope.llm.sampling import labelled_sample

UNDETERMINED = "und"
GRAM_LENGTHS = range(1, 5)

_GRAM_BITS = 16
_TEXTS_PER_MATMUL = 32
_TEXTS_PER_BAND = 64

# Landmark prefixes of these character lengths calibrate short-text scores, even if the corpus has few short texts.
_PREFIX_LENGTHS = [8 << shift for shift in range(8)]

# Integer sums below 2 ** 24 are exact in float32, regardless of summation order.
_WEIGHT_TOTAL = 1 << 23


class Threshold(NamedTuple):
    """A language's minimum accepted ``scores`` by text length, given as ``norms`` (square roots of n-gram counts)."""

    norms: np.ndarray
    scores: np.ndarray

    @classmethod
    def of(cls, norms: np.ndarray, held_out_scores: np.ndarray) -> "Threshold":
        """Fit thresholds that reject scores below both half the median and Q1 - 3 * IQR of their length bin.

        Short-text scores vary too much to have such outliers, so their thresholds are lenient.
        """
        bins = np.array_split(
            np.argsort(norms, kind="stable"), max(len(norms) // _TEXTS_PER_BAND, 1)
        )
        q1, median, q3 = np.transpose(
            [
                np.quantile(held_out_scores[indices], [0.25, 0.5, 0.75])
                for indices in bins
            ]
        )
        scores = np.minimum(median / 2, q1 - 3 * (q3 - q1)).clip(0)
        return cls(np.array([np.median(norms[indices]) for indices in bins]), scores)

    def at(self, norms: np.ndarray) -> np.ndarray:
        """Interpolate the threshold at the given norms.

        Outside the fitted range, it decays like the kernel between a text and a substring of it.
        """
        clipped = norms.clip(self.norms[0], self.norms[-1])
        return np.interp(clipped, self.norms, self.scores) * np.minimum(
            norms / clipped, clipped / norms
        )


class LanguageModel(NamedTuple):
    """A fitted language classifier.

    ``weights`` is the landmarks' presence matrix times their coefficients, quantized in units of ``scale``.
    A single product with a batch's presence matrix thus evaluates every landmark kernel for every language.
    """

    languages: list[str]
    weights: np.ndarray
    scale: float
    thresholds: list[Threshold]

    def predict(self, text: Column) -> Column:
        """Predict the language as a struct of ``lang_pred``, ``score`` and ``threshold``.

        ``score`` is the highest regression output, clipped to [0, 1], and ``threshold`` is the minimum
        accepted score for that language and text length. The result is ``und`` with score 0 if the text
        is null or has no letters, or if the model had no training data.
        """
        zeros = (F.lit(0.0).alias(name) for name in ("score", "threshold"))
        undetermined = F.struct(F.lit(UNDETERMINED).alias("lang_pred"), *zeros)
        if not self.languages:
            return undetermined
        prediction = map_text_batches(
            text,
            self._best,
            "struct<lang_pred: string, score: double, threshold: double>",
        )
        return F.when(_has_letter(text), prediction).otherwise(undetermined)

    def _best(self, texts: pa.Array) -> pa.Array:
        raw_scores = np.empty((len(texts), len(self.languages)))
        norms = np.empty(len(texts))
        for start in range(0, len(texts), _TEXTS_PER_MATMUL):
            rows = slice(start, start + _TEXTS_PER_MATMUL)
            presence = _presence_matrix(texts[rows])
            norms[rows] = np.sqrt([np.count_nonzero(row) for row in presence])
            raw_scores[rows] = (
                presence.astype(np.float32) @ self.weights / norms[rows, None]
            )
        lang_ids = raw_scores.argmax(axis=1)
        labels = pa.array(self.languages).take(lang_ids)
        scores = pa.array(np.clip(raw_scores.max(axis=1) * self.scale, 0, 1))
        thresholds = pa.array(
            np.array([threshold.at(norms) for threshold in self.thresholds])[
                lang_ids, np.arange(len(lang_ids))
            ]
        )
        return pa.StructArray.from_arrays(
            [labels, scores, thresholds], ["lang_pred", "score", "threshold"]
        )


def fit_language_model(
    documents: DataFrame,
    max_rows: int = 8192,
    n_landmarks: int = 256,
    ridge: float = 0.01,
) -> LanguageModel:
    """Fit a model on ``text`` and ``lang`` of at most ``max_rows`` documents, sampled evenly across languages.

    Rows with a null ``doc_id`` or ``lang``, or with no letters, are ignored. Set ``n_landmarks`` to
    allow at least a dozen per language. Thresholds are calibrated on the leave-one-out scores of the
    texts and their prefixes.
    """
    labels = documents.select("doc_id", F.col("lang").alias("label"))
    sample = labelled_sample(documents, labels, max_rows, F.col("label")).where(
        _has_letter(F.col("text"))
    )
    sort_cols = ["draw", "doc_id", "label"]
    landmark_ids = [
        row.doc_id
        for row in sample.select(sort_cols).orderBy(sort_cols).take(n_landmarks)
    ]
    landmark_docs = sample.where(F.col("doc_id").isin(landmark_ids))
    packed = sorted(
        row[0]
        for row in landmark_docs.select(
            map_text_batches(F.col("text"), _packed_presence_matrix, "binary")
        ).collect()
    )
    if not packed:
        return LanguageModel([], np.empty(0), 0.0, [])
    landmarks = np.frombuffer(b"".join(packed), np.uint64).reshape(len(packed), -1)

    def compute_kernel_rows(texts: pa.Array) -> pa.Array:
        """Return each text's norm, followed by its kernel value against every landmark."""
        presence = np.packbits(_presence_matrix(texts), axis=1).view(np.uint64)
        return pa.array(
            list(
                np.column_stack([_norms(presence), _cosine_kernel(presence, landmarks)])
            )
        )

    prefixes = landmark_docs.withColumn("cut", F.explode(F.lit(_PREFIX_LENGTHS))).where(
        F.col("cut") < F.length("text")
    )
    rows = sample.withColumn("cut", F.lit(0)).unionByName(
        prefixes.withColumn("text", F.left("text", "cut"))
    )
    rows = rows.select(
        *sort_cols,
        "cut",
        map_text_batches(F.col("text"), compute_kernel_rows, "array<double>").alias(
            "kernel"
        )
    )
    rows = rows.toArrow().sort_by(
        [(column, "ascending") for column in [*sort_cols, "cut"]]
    )
    languages, lang_ids = np.unique(rows["label"].to_pylist(), return_inverse=True)
    kernel_rows = (
        rows["kernel"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, 1 + len(landmarks))
    )
    norms = kernel_rows[:, 0]
    kernel = kernel_rows[:, 1:]
    targets = np.eye(len(languages))[lang_ids]
    coefficients, held_out = fit_nystroem_ridge(
        kernel,
        _cosine_kernel(landmarks, landmarks),
        targets,
        ridge,
        rows["cut"].to_numpy() == 0,
    )
    thresholds = [
        Threshold.of(norms[mask], held_out[mask, lang_id])
        for lang_id, mask in enumerate(targets.T == 1)
    ]

    weights = np.zeros((1 << _GRAM_BITS, len(languages)))
    for landmark, row in zip(
        landmarks, coefficients / _norms(landmarks)[:, None], strict=True
    ):
        weights[np.flatnonzero(np.unpackbits(landmark.view(np.uint8)))] += row
    scale = float(np.abs(weights).sum(axis=0).max()) / _WEIGHT_TOTAL
    return LanguageModel(
        languages.tolist(),
        np.rint(weights / scale).astype(np.float32),
        scale,
        thresholds,
    )


def with_language(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and ``score`` for each row's full ``text``, replacing existing columns of those names.

    Identical texts get identical results, and ties go to the first language in alphabetical order.
    """
    prediction = model.predict(F.col("text"))
    return documents.withColumns(
        {"lang_pred": prediction["lang_pred"], "score": prediction["score"]}
    )


def filter_by_language(
    documents: DataFrame,
    model: LanguageModel,
    min_score: float = 0.2,
    languages: list[str] | None = None,
) -> DataFrame:
    """Keep rows predicted as one of ``languages`` (default: any trained language) with at least ``min_score``.

    The score must also reach the model's length-dependent threshold, which rejects unseen languages
    in the same script. Very short texts carry too little signal for that, so only ``min_score`` applies.
    If the model had no training data and ``languages`` is None, all rows containing a letter are kept.
    """
    if languages is None and not model.languages:
        return documents.where(_has_letter(F.col("text")))
    prediction = model.predict(F.col("text"))
    allowed_langs = [
        lang
        for lang in (model.languages if languages is None else languages)
        if lang != UNDETERMINED
    ]
    threshold = F.greatest(prediction["threshold"], F.lit(min_score))
    return documents.where(
        prediction["lang_pred"].isin(allowed_langs) & (prediction["score"] >= threshold)
    )


def fit_nystroem_ridge(
    kernel: np.ndarray,
    landmark_kernel: np.ndarray,
    targets: np.ndarray,
    ridge: float,
    train_mask: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit on the ``train_mask`` rows and return per-target landmark coefficients and leave-one-out predictions.

    Each non-training row is tied to the preceding training row, and both are predicted from a fit that
    excludes that training row. Near-zero eigenvalues caused by duplicate landmarks are dropped.
    """
    eigenvalues, eigenvectors = np.linalg.eigh(landmark_kernel)
    nonzero = eigenvalues > 1e-9 * eigenvalues.max()
    whitening = eigenvectors[:, nonzero] / np.sqrt(eigenvalues[nonzero])
    features = kernel @ whitening
    x_train = features[train_mask]
    train_idx = np.cumsum(train_mask) - 1
    normal_matrix = x_train.T @ x_train + ridge * np.eye(nonzero.sum())
    coef = np.linalg.solve(normal_matrix, x_train.T @ targets[train_mask])
    influence = x_train @ np.linalg.inv(normal_matrix)
    loo_residuals = (targets[train_mask] - x_train @ coef) / (
        1 - np.vecdot(influence, x_train)
    )[:, None]
    return (
        whitening @ coef,
        features @ coef
        - np.vecdot(features, influence[train_idx])[:, None] * loo_residuals[train_idx],
    )


def _has_letter(text: Column) -> Column:
    return text.rlike(r"\p{L}")


def _presence_matrix(texts: pa.Array) -> np.ndarray:
    """Build a boolean (texts, n-gram buckets) presence matrix. Space padding ensures that no row is all zeros."""
    presence = np.zeros((len(texts), 1 << _GRAM_BITS), bool)
    for ngrams in Characters.of(texts).folded().grams(GRAM_LENGTHS):
        buckets = ngrams.buckets(_GRAM_BITS)
        for text_idx, row in enumerate(presence):
            row[buckets.of(text_idx)] = True
    return presence


def _packed_presence_matrix(texts: pa.Array) -> pa.Array:
    return pa.array(
        [row.tobytes() for row in np.packbits(_presence_matrix(texts), axis=1)]
    )


def _cosine_kernel(packed: np.ndarray, landmarks: np.ndarray) -> np.ndarray:
    dot_products = np.array(
        [np.bitwise_count(row & landmarks).sum(axis=1) for row in packed]
    )
    return dot_products / np.outer(_norms(packed), _norms(landmarks))


def _norms(packed: np.ndarray) -> np.ndarray:
    return np.sqrt(np.bitwise_count(packed).sum(axis=1))
