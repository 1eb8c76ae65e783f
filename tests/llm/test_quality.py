import numpy as np
import pytest
from pyspark.sql import functions as F

from flatscope.llm.quality import fit_quality_model, filter_by_quality, with_quality
from flatscope.llm.queries import quality_scores
from flatscope.llm.stages import read_table
from flatscope.session import create_local_df
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_documents,
    create_edge_case_documents,
    prose,
    with_conflicting_columns,
)
from tests.support import to_sorted_tuples

LABEL_SCHEMA = "doc_id bigint, label int"


def shouted(seed: int) -> str:
    # Synthetic low-quality text: all caps with excessive punctuation.
    return prose(seed).upper().replace(" ", "!! ")


def stuttered(seed: int, language: str = "south") -> str:
    # Synthetic low-quality text: every word is repeated.
    return " ".join(
        word for word in prose(seed, 4, language).split() for _ in range(20)
    )


@pytest.fixture(scope="module")
def training(spark):
    texts = [[prose, shouted, prose, stuttered][seed % 4](seed) for seed in range(200)]
    labels = [(seed, 1 - seed % 2) for seed in range(200)] + [
        (0, 1),
        (200, None),
        (None, 0),
        (999, 0),
        (201, 7),
    ]
    docs_df = make_documents(spark, [*texts, prose(1), prose(2)])
    return with_conflicting_columns(docs_df), create_local_df(
        spark, labels, LABEL_SCHEMA
    )


@pytest.fixture(scope="module")
def model(training):
    return fit_quality_model(*training)


def test_filter_drops_unseen_low_quality_text_and_keeps_prose(spark, model):
    docs_df = make_documents(
        spark,
        [
            prose(900),
            shouted(901),
            stuttered(902),
            stuttered(903, "north"),
            prose(904, 8),
        ],
    )
    assert to_sorted_tuples(filter_by_quality(docs_df, model), "doc_id") == [(0,), (4,)]


def test_filter_drops_long_document_with_low_quality_suffix(spark, model):
    assert (
        filter_by_quality(
            make_documents(spark, [f"{prose(1, 50_000)} {shouted(2) * 3000}"]), model
        ).count()
        == 0
    )


def test_edge_case_rows_get_valid_scores(spark, model):
    scored_rows = with_quality(create_edge_case_documents(spark), model).collect()
    scores = {row.doc_id: row.score for row in scored_rows}
    assert len(scored_rows) == len(EDGE_CASE_ROWS) and all(
        0 <= score <= 1 for score in scores.values()
    )
    assert scores[1] == scores[2] and scores[7] == scores[8] > 0.5 and scores[6] > 0.5
    assert (
        filter_by_quality(create_edge_case_documents(spark), model).schema
        == create_edge_case_documents(spark).schema
    )


def test_training_is_independent_of_partitioning(training, model):
    retrained_model = fit_quality_model(*(df.repartition(7) for df in training))
    np.testing.assert_array_equal(retrained_model.embeddings, model.embeddings)


def test_scores_default_to_one_half_without_training_data(spark, training):
    empty_model = fit_quality_model(
        make_documents(spark, []), create_local_df(spark, [], LABEL_SCHEMA)
    )
    for untrained_model in (empty_model, fit_quality_model(*training, max_bytes=10)):
        assert to_sorted_tuples(
            with_quality(make_documents(spark, [None, "words"]), untrained_model),
            "score",
        ) == [(0.5,), (0.5,)]
    assert with_quality(make_documents(spark, []), empty_model).count() == 0


def test_classifies_held_out_documents(spark, medium_input):
    labels_df = read_table(spark, medium_input, "labels")
    held_out_df = (
        quality_scores(spark, medium_input).where("held_out").join(labels_df, "doc_id")
    )
    positive_rates = dict(
        held_out_df.groupBy("quality").agg(F.avg("predicted")).collect()
    )
    assert positive_rates[1] > 0.97 and positive_rates[0] < 0.15
