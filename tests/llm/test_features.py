import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from flatscope.llm.batches import iter_text_slices
from flatscope.llm.features import Characters, Vocabulary, normalized_words
from flatscope.llm.sampling import in_fold, labelled_sample
from flatscope.session import create_local_df
from tests.llm.support import make_documents, create_documents_df
from tests.support import to_sorted_tuples


def to_binary_array(*texts: str) -> pa.Array:
    return pa.array([text.encode() for text in texts], pa.large_binary())


def test_slices_cover_all_texts_without_splitting_them():
    texts = ["a" * 30, None, "b" * 500, "", "c" * 60, "d" * 60]
    slices = [
        text_slice.to_pylist()
        for _, text_slice in iter_text_slices(pa.array(texts), max_bytes=100)
    ]
    assert sum(slices, []) == [(text or "").encode() for text in texts]
    assert [b"b" * 500] in slices


def test_tokenization_ignores_case_and_punctuation_and_splits_ideographs():
    words = normalized_words(
        to_binary_array("Élan—VITAL, “élan”", "", "vital 漢字")
    ).hashes()
    assert words.counts().tolist() == [3, 0, 3]
    assert words.of(0)[0] == words.of(0)[2] != words.of(0)[1] == words.of(2)[0]


def test_tokenization_handles_invalid_utf8():
    assert normalized_words(pa.array([b"one \xff two"])).hashes().counts().tolist() == [
        2
    ]


@settings(deadline=None, database=None)
@given(st.lists(st.text(max_size=30), min_size=1, max_size=5))
def test_features_are_independent_of_other_texts_in_batch(texts):
    def extract_features(batch: pa.Array, text_index: int) -> list:
        words = normalized_words(batch)
        features = [
            words.hashes(),
            words.stems(2),
            words.hashes().runs(3),
            *Characters.of(batch).grams(range(1, 6)),
        ]
        return [feature.of(text_index).tolist() for feature in features]

    for i, text in enumerate(texts):
        assert extract_features(to_binary_array(*texts), i) == extract_features(
            to_binary_array(text), 0
        )


def test_vocabulary_finds_exactly_its_members():
    values = np.random.default_rng(0).integers(0, 2**64, 5000, np.uint64)
    vocabulary = Vocabulary(values[::7])
    positions, term_ids = vocabulary.find(values)
    assert (
        positions.tolist() == list(range(0, 5000, 7))
        and (vocabulary.hashes[term_ids] == values[::7]).all()
    )
    assert len(Vocabulary([]).find(values)[0]) == 0


def test_folds_are_assigned_by_crc32_of_id(spark):
    ids = [None, -3, *range(30)]
    result_df = create_documents_df(spark, [(doc_id, "") for doc_id in ids]).select(
        "doc_id", in_fold(F.col("doc_id"), 1, 3)
    )
    assert to_sorted_tuples(result_df) == [
        (i, i is not None and zlib.crc32(str(i).encode()) % 3 == 1) for i in ids
    ]


def test_stratified_sample_is_bounded_deterministic_and_keeps_rare_labels(spark):
    documents_df = make_documents(spark, map(str, range(500)))
    rows = [(doc_id, "rare" if doc_id < 5 else "common") for doc_id in range(600)] + [
        (1, "rare"),
        (7, None),
    ]
    labels_df = create_local_df(spark, rows, "doc_id bigint, label string")
    sample = to_sorted_tuples(
        labelled_sample(documents_df, labels_df, 40, F.col("label")),
        "doc_id",
        "label",
        "text",
    )
    assert Counter(label for _, label, _ in sample) == {"rare": 5, "common": 35}
    assert all(text == str(doc_id) for doc_id, _, text in sample)
    resampled_df = labelled_sample(
        documents_df.repartition(3), labels_df.repartition(5), 40, F.col("label")
    )
    assert to_sorted_tuples(resampled_df, "doc_id", "label", "text") == sample
