import re
from itertools import product
from statistics import fmean

import numpy as np
import pytest
from pyspark.sql import functions as F

from flatscope.llm.bm25 import InvertedIndex
from flatscope.llm.decontamination import (
    contamination_report,
    drop_contaminated,
    find_leaks,
    split_question_answer,
)
from flatscope.llm.queries import benchmark_contamination
from flatscope.llm.stages import read_table
from flatscope.session import create_local_df
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    make_documents,
    prose,
    with_conflicting_columns,
    create_documents_df,
)
from tests.support import to_sorted_tuples

# Synthetic benchmark items.
BENCHMARK_ITEMS = [
    (seed, prose(seed, 30, "north"), prose(seed + 50, 6, "north")) for seed in range(20)
]


def items(spark, rows=tuple(BENCHMARK_ITEMS)):
    return with_conflicting_columns(
        create_local_df(spark, rows, "item_id bigint, question string, answer string")
    )


def tokenize_words(text: str) -> list[str]:
    return re.findall(r"[^\W_]+", text.lower())


def replace_word_at(words: list[str], position: int) -> str:
    return " ".join([*words[:position], "changed", *words[position + 1 :]])


def is_contaminated_reference(
    text: str, question: list[str], answer: list[str]
) -> bool:
    def ngram_coverage(words: list[str], n: int) -> list[bool]:
        n = min(n, len(words))
        starts = [
            i
            for i in range(len(words) - n + 1)
            if f" {' '.join(words[i : i + n])} " in f" {text} "
        ]
        return [
            any(i <= position < i + n for i in starts) for position in range(len(words))
        ]

    question_matched, answer_matched = (
        fmean(ngram_coverage(words, 5)) >= 0.7 for words in (question, answer)
    )
    item_coverage = ngram_coverage(question + answer, 5)
    combined_match = (
        answer_matched
        and any(ngram_coverage(question, 5))
        and sum(item_coverage) / len(question) >= 0.7
    )
    item_matched = (
        any(ngram_coverage(question + answer, 13)) or fmean(item_coverage) >= 0.7
    )
    return (
        item_matched
        or combined_match
        or question_matched
        and (len(question) >= 5 or answer_matched)
    )


@pytest.mark.parametrize("threshold", [0.5, 3.0, 6.0])
def test_block_max_wand_matches_exhaustive_scoring(threshold):
    rng = np.random.default_rng(0)
    matrix = rng.exponential(0.4, (40, 700)) * (
        rng.random((40, 700)) < np.geomspace(0.9, 0.02, 40)[:, None]
    )
    index = InvertedIndex(*np.nonzero(matrix), matrix[matrix > 0])
    for size in (0, 1, 5, 20):
        terms = rng.choice(40, size, replace=False)
        expected = {
            item: score
            for item, score in enumerate(matrix[terms].sum(axis=0))
            if score >= threshold
        }
        assert index.search(terms.tolist(), threshold) == pytest.approx(expected)


def test_distinguishes_leaks_from_chance_overlap(spark):
    edited = " ".join(
        "changed" if i in (11, 22) else word
        for i, word in enumerate(BENCHMARK_ITEMS[3][1].split())
    )
    texts = [
        f"{prose(1)} {BENCHMARK_ITEMS[0][1]} {BENCHMARK_ITEMS[0][2]} {prose(2)}",
        BENCHMARK_ITEMS[1][1].upper().replace(" ", " -\n"),
        f"{LONG_TEXT} {' '.join(BENCHMARK_ITEMS[2][1].split()[5:18])}",
        edited,
        " ".join(BENCHMARK_ITEMS[4][1].split()[:12]),
        " ".join(reversed(BENCHMARK_ITEMS[5][1].split())),
        f"{prose(3)} {BENCHMARK_ITEMS[6][2]}",
    ]
    actual = to_sorted_tuples(
        find_leaks(make_documents(spark, texts), items(spark)).drop("bm25")
    )
    assert actual == [
        (0, 0, 1, 1, True),
        (1, 1, 1, 0, True),
        (2, 2, 13 / 30, 0, True),
        (3, 3, 28 / 30, 0, False),
    ]


def test_finds_excerpt_at_every_offset_and_with_multiple_indexes(spark):
    texts = [
        f"{prose(9, offset)} {' '.join(BENCHMARK_ITEMS[offset % 20][1].split()[:13])} {prose(8)}"
        for offset in range(200)
    ]
    single_index_leaks = to_sorted_tuples(
        find_leaks(make_documents(spark, texts), items(spark))
    )
    assert [leak[:2] for leak in single_index_leaks] == [
        (offset, offset % 20) for offset in range(200)
    ]
    assert (
        to_sorted_tuples(
            find_leaks(make_documents(spark, texts), items(spark), index_words=250)
        )
        == single_index_leaks
    )


def test_retrieval_matches_brute_force_verification(spark):
    # Synthetic items, with edited, partial and scattered excerpts of each.
    sizes = [
        *((size - size // 4, size // 4) for size in range(15, 25)),
        (2, 20),
        (4, 1),
        (2, 3),
        (6, 18),
        (40, 8),
    ]
    qa_pairs = [
        (
            tokenize_words(prose(n, a, "north")),
            tokenize_words(prose(n + 50, b, "north")),
        )
        for n, (a, b) in enumerate(sizes)
    ]
    filler = f" {' '.join(tokenize_words(prose(1, 140)))} "
    texts = []
    for question, answer in qa_pairs:
        item_words = question + answer
        texts += [
            replace_word_at(words, i)
            for words in (question, item_words)
            for i in range(len(words))
        ]
        texts += [
            " ".join(words)
            for i in range(len(item_words))
            for words in (item_words[:i], item_words[i:])
        ]
        texts.append(
            filler.join(
                " ".join(item_words[start : start + 5])
                for start in range(0, len(item_words), 5)
            )
        )
        texts.append(filler.join(map(" ".join, (question, answer))))
    pairs = product(enumerate(texts), enumerate(qa_pairs))
    expected = [
        (doc_id, item_id)
        for (doc_id, text), (item_id, item) in pairs
        if is_contaminated_reference(text, *item)
    ]
    benchmark_df = items(
        spark,
        [(item_id, *map(" ".join, item)) for item_id, item in enumerate(qa_pairs)],
    )
    assert (
        to_sorted_tuples(
            find_leaks(make_documents(spark, texts), benchmark_df), "doc_id", "item_id"
        )
        == expected
    )
    assert 0 < len(expected) < len(texts)


def test_detects_short_item_with_any_word_changed_when_answer_is_present(spark):
    # Synthetic items, with edited copies of each.
    words_by_size = {
        size: tokenize_words(prose(size, size, "north")) for size in range(15, 25)
    }
    rows = [
        (size, " ".join(words[: -(size // 4)]), " ".join(words[-(size // 4) :]))
        for size, words in words_by_size.items()
    ]
    edited = [
        (size, replace_word_at(words, i))
        for size, words in words_by_size.items()
        for i in range(size)
    ]
    without_answer = replace_word_at(words_by_size[16][:12], 4)
    only_answer = " ".join(words_by_size[24][-6:])
    leaks_df = find_leaks(
        create_documents_df(spark, [*edited, (1, without_answer), (2, only_answer)]),
        items(spark, rows),
    )
    assert to_sorted_tuples(leaks_df, "doc_id", "item_id") == [
        (size, size) for size, _ in edited
    ]


def test_short_question_matches_only_with_its_answer(spark):
    short_items_df = items(
        spark, [(1, "Who won?", "The green team did"), (2, "Yes", "no")]
    )
    documents_df = make_documents(
        spark, ["Who won? Yes, no.", "Who won? The green team did."]
    )
    assert to_sorted_tuples(find_leaks(documents_df, short_items_df), "doc_id") == [
        (1,)
    ]


def test_handles_edge_case_documents_and_items(spark):
    question = BENCHMARK_ITEMS[0][1]
    df = with_conflicting_columns(
        create_documents_df(spark, [*EDGE_CASE_ROWS, (50, question), (50, question)])
    )
    edge_case_items = [
        (1, question, None),
        (1, question, None),
        (2, question, ""),
        (3, None, None),
        (None, "", ""),
    ]
    leaks_df = find_leaks(df, items(spark, edge_case_items))
    assert to_sorted_tuples(leaks_df, "doc_id", "item_id") == [
        (50, 1),
        (50, 1),
        (50, 2),
        (50, 2),
    ]
    report_df = contamination_report(df, leaks_df)
    assert report_df.count() == len(EDGE_CASE_ROWS) + 2
    assert (
        to_sorted_tuples(
            report_df.where("contaminated"), "doc_id", "leaked_items", "item_id"
        )
        == [(50, 2, 1)] * 2
    )
    assert to_sorted_tuples(drop_contaminated(df, leaks_df)) == to_sorted_tuples(
        df.where("doc_id IS DISTINCT FROM 50")
    )


def test_empty_tables_have_no_leaks(spark):
    df = make_documents(spark, [BENCHMARK_ITEMS[0][1]])
    assert find_leaks(make_documents(spark, []), items(spark)).count() == 0
    assert to_sorted_tuples(
        contamination_report(df, find_leaks(df, items(spark, []))), "contaminated"
    ) == [(False,)]


def test_items_are_split_into_question_and_answer(spark):
    df = make_documents(
        spark,
        [
            "Why? Really? Because.",
            "Two and two. Answer: four",
            "a b c d e f g h",
            "",
            None,
        ],
    )
    assert [
        row[1:]
        for row in to_sorted_tuples(
            df.select("doc_id", *split_question_answer(F.col("text")))
        )
    ] == [
        ("Why? Really", " Because."),
        ("Two and two. ", "Answer: four"),
        ("a b c d e f", "g h"),
        ("", ""),
        (None, None),
    ]


def test_query_flags_documents_with_13_gram_overlap(spark, medium_input):
    def extract_ngrams(text: str) -> set[tuple]:
        words = re.findall(r"[^\W_]+", text.lower())
        return set(zip(*(words[start:] for start in range(13))))

    benchmark_ngrams = set().union(
        *(
            extract_ngrams(row.text)
            for row in read_table(spark, medium_input, "benchmark").collect()
        )
    )
    texts = to_sorted_tuples(
        read_table(spark, medium_input, "documents"), "doc_id", "text"
    )
    expected = [
        (doc_id, not benchmark_ngrams.isdisjoint(extract_ngrams(text)))
        for doc_id, text in texts
    ]
    assert (
        to_sorted_tuples(
            benchmark_contamination(spark, medium_input), "doc_id", "contaminated"
        )
        == expected
    )
    assert any(is_contaminated for _, is_contaminated in expected)
