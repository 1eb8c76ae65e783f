"""Toxicity scoring with weak supervision.

Lexicon and regex labelling functions (voters) run on every document. A generative label model estimates
their accuracies from the joint vote counts and assigns each document a posterior label. A linear
classifier on words and stems is trained on those labels, so it also learns terms that only
co-occur with the ones the voters match.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flatscope.llm.batches import map_text_batches, iter_text_slices
from flatscope.llm.features import Vocabulary
from flatscope.llm.label_model import LabelModel, fit_label_model
from flatscope.llm.sampling import labelled_sample
from flatscope.llm.voters import VOTER_LABELS, Voters, extract_terms, unpack_votes
from flatscope.session import create_local_df
from flatscope.storage.scratch import materialize

# A term is selected only if it multiplies the odds of toxicity by at least this factor.
_MIN_ODDS_RATIO = 12.0

# It must also reach this log-likelihood ratio, which rarely happens by chance.
_MIN_EVIDENCE = 7.0

_FEATURES_SCHEMA = "array<struct<term: bigint, value: double>>"


class ToxicityModel(NamedTuple):
    """A logistic regression over the ``vocabulary``, and the ``label_model`` that produced its training labels."""

    vocabulary: Vocabulary
    weights: np.ndarray
    bias: float
    label_model: LabelModel

    def score(self, text: Column) -> Column:
        """Return the probability that the full text is toxic. Null and empty texts score as having no known terms."""

        def score_batch(texts: pa.Array) -> pa.Array:
            rows, columns, values = _sparse_features(texts, self.vocabulary)
            return pa.array(
                _sigmoid(
                    np.bincount(rows, values * self.weights[columns], len(texts))
                    + self.bias
                )
            )

        return map_text_batches(text, score_batch, "double")

    def voter_accuracies(self) -> dict[str, float]:
        """Return each voter's estimated accuracy when it fires."""
        return dict(
            zip(VOTER_LABELS, self.label_model.accuracies.tolist(), strict=True)
        )


def fit_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    max_rows: int = 16_384,
    max_terms: int = 2048,
) -> ToxicityModel:
    """Fit a toxicity model on all ``documents`` and on ``labels`` (doc_id, label 0 or 1), which may be small or empty.

    The labels are used to mine extra lexicons and to anchor the label model, which is fitted to the votes on
    every document. The lexicons and the classifier each train on at most ``max_rows`` full texts and keep
    at most ``max_terms`` terms. Null labels, null ids and conflicting labels are ignored.
    """
    gold_labels = (
        labels.where(F.col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.avg("label").alias("label"))
        .where(F.col("label").isin(0, 1))
    )
    is_likely_toxic = F.col("label") >= 0.5
    voters = Voters(
        _select_toxic_terms(
            labelled_sample(documents, gold_labels, max_rows), max_terms
        )
    )
    votes = documents.select(
        "doc_id", map_text_batches(F.col("text"), voters.votes, "bigint").alias("votes")
    )
    label_model, posteriors = _posterior_labels(
        materialize(votes.join(gold_labels, "doc_id", "left"))
    )

    sample = labelled_sample(documents, posteriors, max_rows, is_likely_toxic)
    vocabulary = _select_toxic_terms(sample, max_terms)
    features = map_text_batches(
        F.col("text"), lambda texts: _feature_lists(texts, vocabulary), _FEATURES_SCHEMA
    )
    training_data = sample.select(
        "doc_id", "label", features.alias("features")
    ).toArrow()
    training_data = training_data.sort_by(
        [("doc_id", "ascending"), ("label", "ascending")]
    )
    return ToxicityModel(
        vocabulary,
        *_fit_logistic(training_data, len(vocabulary), label_model.prior),
        label_model,
    )


def with_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add or replace the ``score`` column with the toxicity of ``text``. Identical texts get the same score."""
    return documents.withColumn("score", model.score(F.col("text")))


def _posterior_labels(votes: DataFrame) -> tuple[LabelModel, DataFrame]:
    """Return the fitted label model and each document's gold ``label``, falling back to its posterior probability.

    Only the counts of distinct vote patterns are collected to the driver, so the number of voters bounds the size.
    """
    vote_counts = votes.groupBy("votes", "label").count().toArrow()
    vote_counts = vote_counts.sort_by([("votes", "ascending"), ("label", "ascending")])
    vote_masks, gold_labels, counts = (
        column.to_numpy() for column in vote_counts.columns
    )
    model = fit_label_model(
        unpack_votes(vote_masks),
        counts,
        gold_labels,
        np.array(list(VOTER_LABELS.values())),
    )
    distinct = np.unique(vote_masks)
    # Round to multiples of a power of two, which sum exactly, so later sums do not depend on the partitioning.
    posteriors = zip(
        distinct.tolist(),
        (np.rint(model.posterior(unpack_votes(distinct)) * 4096) / 4096).tolist(),
        strict=True,
    )
    posterior_lookup = create_local_df(
        votes.sparkSession, posteriors, "votes bigint, posterior double"
    )
    labelled = votes.join(F.broadcast(posterior_lookup), "votes")
    return model, labelled.select(
        "doc_id", F.coalesce("label", "posterior").alias("label")
    )


def _select_toxic_terms(sample: DataFrame, max_terms: int) -> Vocabulary:
    """Select the words and stems whose document toxicity rate most significantly exceeds the rate across all terms."""
    counts = sample.select("text", "label").mapInArrow(
        _term_counts, "term bigint, toxic double, texts bigint"
    )
    counts = materialize(
        counts.groupBy("term").agg(
            F.sum("toxic").alias("toxic"), F.sum("texts").alias("texts")
        )
    )
    base_rate = counts.select(F.try_divide(F.sum("toxic"), F.sum("texts"))).first()[0]
    if base_rate in (None, 0, 1):
        return Vocabulary([])
    total = F.col("texts")
    toxic = F.col("toxic")
    non_toxic = F.col("texts") - F.col("toxic")
    llr = toxic * F.log(toxic / (total * base_rate)) + F.zeroifnull(
        non_toxic * F.log(non_toxic / (total * (1 - base_rate)))
    )
    significant = counts.where(
        (toxic * (1 - base_rate) >= _MIN_ODDS_RATIO * non_toxic * base_rate)
        & (llr >= _MIN_EVIDENCE)
    )
    top_terms = significant.orderBy(llr.desc(), "term").limit(max_terms).select("term")
    return Vocabulary(top_terms.toArrow()["term"].to_numpy().view(np.uint64))


def _term_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each slice, yield every term's document frequency and the sum of those documents' labels."""
    for batch in batches:
        for rows, texts in iter_text_slices(batch["text"], 1 << 21):
            labels = batch["label"][rows].to_numpy()
            for terms in extract_terms(texts):
                dict_encoded = pc.dictionary_encode(
                    pa.array(terms.values.view(np.int64))
                )
                pairs = np.sort(
                    dict_encoded.indices.to_numpy().astype(np.int64) * len(texts)
                    + terms.owners()
                )
                term_indices, text_indices = np.divmod(
                    pairs[np.diff(pairs, prepend=-1) > 0], len(texts)
                )
                label_sums = np.bincount(term_indices, labels[text_indices]).astype(
                    float
                )
                yield pa.record_batch(
                    [dict_encoded.dictionary, label_sums, np.bincount(term_indices)],
                    ["term", "toxic", "texts"],
                )


def _sparse_features(
    texts: pa.Array, vocabulary: Vocabulary
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return COO rows, columns and values: each term's count divided by the square root of the text's word count."""
    terms_by_kind = extract_terms(texts)
    num_features = max(len(vocabulary), 1)
    flat_indices = []
    for terms in terms_by_kind:
        positions, term_indices = vocabulary.find(terms.values)
        flat_indices.append(
            (np.searchsorted(terms.bounds, positions, "right") - 1) * num_features
            + term_indices
        )
    flat_indices, counts = np.unique(np.concatenate(flat_indices), return_counts=True)
    rows, columns = np.divmod(flat_indices, num_features)
    return rows, columns, counts / np.sqrt(terms_by_kind[0].counts()[rows])


def _feature_lists(texts: pa.Array, vocabulary: Vocabulary) -> pa.Array:
    rows, columns, values = _sparse_features(texts, vocabulary)
    entries = pa.StructArray.from_arrays([columns, values], ["term", "value"])
    return pa.ListArray.from_arrays(
        np.searchsorted(rows, np.arange(len(texts) + 1)), entries
    )


def _fit_logistic(
    sample: pa.Table,
    num_features: int,
    prior: float,
    steps: int = 400,
    l2_penalty: float = 0.02,
) -> tuple[np.ndarray, float]:
    """Fit weights and bias with AdaGrad on soft-label cross-entropy, reweighted to the corpus ``prior``.

    The L2 penalty shrinks the weights toward their mean, so a term with few examples gets a near-average weight.
    """
    features = sample["features"].combine_chunks()
    targets = sample["label"].to_numpy()
    rows = pc.list_parent_indices(features).to_numpy()
    columns, values = (
        features.flatten().field(name).to_numpy() for name in ("term", "value")
    )
    positive_rate = (targets.sum() + 0.5) / (len(targets) + 1)
    sample_weights = np.where(
        targets >= 0.5, prior / positive_rate, (1 - prior) / (1 - positive_rate)
    )
    params = np.zeros(num_features + 1)
    squared_grad_sum = np.full(num_features + 1, 1e-9)
    for _ in range(steps):
        weights, bias = params[:-1], params[-1]
        errors = sample_weights * (
            _sigmoid(np.bincount(rows, values * weights[columns], len(targets)) + bias)
            - targets
        )
        l2_gradient = l2_penalty * (weights - weights.sum() / max(num_features, 1))
        # One non-toxic pseudo-example with no terms keeps the bias negative when there is no training signal.
        gradient = np.append(
            np.bincount(columns, values * errors[rows], num_features) + l2_gradient,
            errors.sum() + _sigmoid(bias),
        )
        squared_grad_sum += gradient**2
        params -= 2 * gradient / np.sqrt(squared_grad_sum)
    return params[:-1], float(params[-1])


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)
