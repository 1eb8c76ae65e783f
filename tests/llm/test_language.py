import numpy as np
import pytest
from pyspark.sql import functions as F

from flatscope.llm.language import (
    GRAM_LENGTHS,
    fit_language_model,
    filter_by_language,
    with_language,
)
from flatscope.llm.queries import language_predictions
from flatscope.llm.stages import filter_language, read_table
from flatscope.session import create_local_df
from tests.llm.support import (
    EDGE_CASE_ROWS,
    SYLLABLES,
    make_documents,
    create_edge_case_documents,
    prose,
)
from tests.support import to_sorted_tuples

LANGUAGES = sorted(SYLLABLES)
SCHEMA = "doc_id bigint, text string, lang string"
TRAINING_ROWS = [
    (seed, prose(seed, 20, LANGUAGES[seed % 3]), LANGUAGES[seed % 3])
    for seed in range(45)
]


@pytest.fixture(scope="module")
def model(spark):
    invalid_rows = [
        (100, None, "north"),
        (101, "123", "west"),
        (102, prose(1), None),
        (None, prose(2), "west"),
    ]
    return fit_language_model(
        create_local_df(
            spark, [*TRAINING_ROWS, TRAINING_ROWS[0], *invalid_rows], SCHEMA
        )
    )


def test_matches_exact_kernel_ridge_regression_when_all_texts_are_landmarks(
    spark, model
):
    def extract_ngrams(text: str) -> set[str]:
        padded = f"    {text.replace(',', ' ').replace('.', ' ')}    "
        return {
            padded[start : start + n]
            for n in GRAM_LENGTHS
            for start in range(len(padded) - n + 1)
        }

    def kernel(texts: list[str]) -> np.ndarray:
        train_ngrams = [extract_ngrams(text) for _, text, _ in TRAINING_ROWS]
        return np.array(
            [
                [len(a & b) / (len(a) * len(b)) ** 0.5 for b in train_ngrams]
                for a in map(extract_ngrams, texts)
            ]
        )

    unseen = [prose(seed, 12, LANGUAGES[seed % 3]) for seed in range(300, 330)]
    targets = np.eye(3)[[seed % 3 for seed, _, _ in TRAINING_ROWS]]
    expected_scores = kernel(unseen) @ np.linalg.solve(
        kernel([text for _, text, _ in TRAINING_ROWS]) + 0.01 * np.eye(45), targets
    )
    _, languages, scores = zip(
        *to_sorted_tuples(
            with_language(make_documents(spark, unseen), model),
            "doc_id",
            "lang_pred",
            "score",
        )
    )
    assert (
        list(languages)
        == LANGUAGES * 10
        == [LANGUAGES[i] for i in expected_scores.argmax(axis=1)]
    )
    np.testing.assert_allclose(
        scores, np.minimum(expected_scores.max(axis=1), 1), atol=0.02
    )


def test_handles_edge_case_documents(spark, model):
    predictions_df = with_language(create_edge_case_documents(spark), model)
    results = {
        row.doc_id: (row.lang_pred, row.score) for row in predictions_df.collect()
    }
    assert (
        predictions_df.count() == len(EDGE_CASE_ROWS) and model.languages == LANGUAGES
    )
    assert [results[doc_id] for doc_id in (1, 2, 3, 4)] == [("und", 0.0)] * 4
    assert results[6][0] == results[None][0] == "south" and results[7] == results[8]
    assert all(0 <= score <= 1 for _, score in results.values())


def test_long_text_is_not_truncated(spark, model):
    text = "ma " * 200_000 + prose(5, 300, "east")
    assert (
        with_language(make_documents(spark, [text]), model).first().lang_pred == "east"
    )


def test_filter_drops_other_languages_and_non_alphabetic_texts_and_preserves_schema(
    spark, model
):
    df = make_documents(
        spark,
        [
            prose(1),
            prose(2, 3, "east"),
            "?!",
            None,
            "ελληνικό κείμενο χωρίς καμία γνωστή λέξη",
        ],
    )
    assert to_sorted_tuples(filter_by_language(df, model), "doc_id") == [(0,), (1,)]
    assert to_sorted_tuples(
        filter_by_language(df, model, languages=["east"]), "doc_id"
    ) == [(1,)]
    assert (
        filter_by_language(create_edge_case_documents(spark), model).schema
        == create_edge_case_documents(spark).schema
    )


def test_filter_drops_unseen_latin_script_languages_and_keeps_short_clean_texts(
    spark, medium_input
):
    # Synthetic sentences in Italian, Finnish, Polish and Indonesian.
    foreign_texts = [
        "Ieri sera siamo andati al mercato per comprare frutta fresca e poi abbiamo cenato con gli amici sul fiume.",
        "Eilen illalla kävimme torilla ostamassa tuoreita hedelmiä ja söimme sitten ystävien kanssa joen rannalla.",
        "Wczoraj wieczorem poszliśmy na targ po świeże owoce, a potem zjedliśmy kolację z przyjaciółmi nad rzeką.",
        "Kemarin sore kami pergi ke pasar desa untuk membeli buah segar lalu makan malam bersama teman di sungai.",
    ]
    labelled_df = read_table(spark, medium_input, "documents").select(
        "doc_id", "text", "lang"
    )
    prefixes = (
        " ".join(text.split()[: 2 + doc_id % 5])
        for doc_id, text in to_sorted_tuples(labelled_df, "doc_id", "text")[:100]
    )
    short_texts = [text for text in prefixes if text.replace(" ", "").isalpha()]
    unlabelled_df = create_local_df(
        spark,
        [
            (None, text, None)
            for text in [*foreign_texts, " ".join(foreign_texts), *short_texts]
        ],
        SCHEMA,
    )
    filtered_df = filter_language(
        spark, labelled_df.unionByName(unlabelled_df), medium_input
    ).where("doc_id IS NULL")
    assert short_texts and sorted(row.text for row in filtered_df.collect()) == sorted(
        short_texts
    )


def test_handles_empty_table_in_training_and_prediction(spark, model):
    empty_df = create_local_df(spark, [], SCHEMA)
    assert with_language(empty_df, model).count() == 0
    untrained = fit_language_model(empty_df)
    assert to_sorted_tuples(
        with_language(make_documents(spark, ["words"]), untrained), "lang_pred", "score"
    ) == [("und", 0.0)]


def test_accuracy_on_held_out_documents(spark, medium_input):
    predictions_df = language_predictions(spark, medium_input).join(
        read_table(spark, medium_input, "documents"), "doc_id"
    )
    assert (
        predictions_df.where("held_out")
        .agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")))
        .first()[0]
        > 0.98
    )
