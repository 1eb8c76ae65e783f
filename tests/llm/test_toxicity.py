import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from flatscope.llm.features import Vocabulary
from flatscope.llm.label_model import fit_label_model
from flatscope.llm.queries import toxicity_scores
from flatscope.llm.stages import read_table
from flatscope.llm.toxicity import fit_toxicity_model, with_toxicity
from flatscope.llm.voters import VOTER_LABELS, Voters, unpack_votes
from flatscope.session import create_local_df
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_documents,
    create_edge_case_documents,
    prose,
    with_conflicting_columns,
    create_documents_df,
)
from tests.support import to_sorted_tuples

LABEL_SCHEMA = "doc_id bigint, label int"

# All abusive text in this file is synthetic test data; "grumvik" is a placeholder for a slur that no lexicon lists.


def scores(spark, model, *texts: str) -> list[float]:
    return [
        score
        for _, score in to_sorted_tuples(
            with_toxicity(make_documents(spark, texts), model), "doc_id", "score"
        )
    ]


def test_label_model_recovers_voter_accuracies_and_correlations_without_labels():
    rng = np.random.default_rng(0)
    true_labels = rng.random(40_000) < 0.3
    vote_rates = np.array(
        [[0.05, 0.1, 0.02, 0.1, 0.6, 0.03], [0.8, 0.7, 0.6, 0.5, 0.05, 0.75]]
    )
    votes = rng.random((len(true_labels), 6)) < vote_rates[true_labels.astype(int)]
    votes = np.column_stack(
        [votes, votes[:, 3] ^ (rng.random(len(true_labels)) < 0.02)]
    ).astype(int)
    voter_labels = np.array([1, 1, 1, 1, 0, 1, 1])
    vote_patterns, counts = np.unique(votes, axis=0, return_counts=True)
    model = fit_label_model(
        vote_patterns,
        counts,
        np.full(len(vote_patterns), np.nan),
        voter_labels,
        steps=200,
    )

    expected_accuracies = [
        (true_labels[votes[:, voter] == 1] == voter_labels[voter]).mean()
        for voter in range(7)
    ]
    np.testing.assert_allclose(model.accuracies, expected_accuracies, atol=0.04)
    assert model.prior == pytest.approx(0.3, abs=0.02)
    assert model.correlations[3, 6] > 0.85 and abs(model.correlations[0, 1]) < 0.1
    correlated_posterior, independent_posterior = model.posterior(
        np.array([[0, 0, 0, 1, 0, 0, 1], [1, 0, 1, 0, 0, 0, 0]])
    )
    assert correlated_posterior < 0.2 and independent_posterior > 0.8


@pytest.mark.parametrize(
    ("text", "voters"),
    [
        ("You are such an IDIOT.", {"insult", "name_calling"}),
        ("Thanks, the foolproof trashcan works.", {"courtesy"}),
        ("SHUT UP RIGHT NOW! f**k", {"dismissal", "shouting", "masked_profanity"}),
        ("", set()),
    ],
)
def test_voters_fire_only_on_matching_text(text, voters):
    votes = Voters(Vocabulary([])).votes(pa.array([text.encode()], pa.large_binary()))
    assert {
        name
        for name, fired in zip(VOTER_LABELS, unpack_votes(votes.to_numpy())[0])
        if fired
    } == voters


def test_classifier_learns_words_cooccurring_with_lexicon_terms_without_labels(spark):
    texts = [
        prose(seed) + " stupid grumvik idiot scum grumvik" * (seed % 8 == 0)
        for seed in range(240)
    ]
    model = fit_toxicity_model(
        make_documents(spark, texts), create_local_df(spark, [], LABEL_SCHEMA)
    )
    toxic_score, clean_score = scores(
        spark, model, f"{prose(500, 10)} grumvik grumvik", prose(501)
    )
    assert toxic_score > 0.5 > clean_score and model.voter_accuracies()["insult"] > 0.9


def test_learns_lexicons_from_labels_and_scores_edge_case_rows(spark):
    rows = [
        (seed, prose(seed) + " grumvik, Grumvik" * (seed % 8 == 0))
        for seed in range(100, 340)
    ]
    labels = [(seed, int(seed % 8 == 0)) for seed in range(100, 220)] + [
        (1, 0),
        (9, 0),
        (9, 1),
        (7, None),
        (None, 1),
    ]
    corpus_df = with_conflicting_columns(
        create_documents_df(spark, rows + EDGE_CASE_ROWS)
    )
    model = fit_toxicity_model(corpus_df, create_local_df(spark, labels, LABEL_SCHEMA))
    assert scores(spark, model, f"{prose(600)} grumvik GRUMVIK")[0] > 0.5

    scored_rows = with_toxicity(create_edge_case_documents(spark), model).collect()
    scores_by_id = {row.doc_id: row.score for row in scored_rows}
    assert len(scored_rows) == len(EDGE_CASE_ROWS) and all(
        0 <= score < 0.5 for score in scores_by_id.values()
    )
    assert scores_by_id[1] == scores_by_id[2] and scores_by_id[7] == scores_by_id[8]


def test_model_trained_on_empty_corpus_predicts_non_toxic(spark):
    model = fit_toxicity_model(
        make_documents(spark, []), create_local_df(spark, [], LABEL_SCHEMA)
    )
    assert scores(spark, model, "words")[0] < 0.5 and scores(spark, model) == []


def test_classifies_held_out_documents(spark, medium_input):
    labels_df = read_table(spark, medium_input, "labels")
    held_out_df = (
        toxicity_scores(spark, medium_input).where("held_out").join(labels_df, "doc_id")
    )
    positive_rates = dict(
        held_out_df.groupBy("toxic").agg(F.avg("predicted")).collect()
    )
    assert positive_rates[1] > 0.6 and positive_rates[0] < 0.03
