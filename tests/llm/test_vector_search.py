import math

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from flatscope.llm.queries import NEAREST_EMBEDDINGS_SQL, nearest_embeddings
from flatscope.llm.vector_search import VerticalVectors, quantize, top_k
from flatscope.session import create_local_df
from tests.llm.support import with_conflicting_columns
from tests.support import assert_same_rows, get_physical_plan, to_sorted_tuples


def create_vectors_df(spark, rows):
    return with_conflicting_columns(
        create_local_df(spark, rows, "vec_id bigint, vector array<bigint>")
    )


def brute_force_top_k(queries: list, candidates: list, k: int) -> list[tuple]:
    results = []
    for query_id, query in queries:
        scores = (
            (sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in candidates
        )
        sort_keys = [
            (-min(max(score, -(2**63)), 2**63 - 1), vec_id)
            for score, vec_id in scores
            if vec_id != query_id
        ]
        results += [
            (query_id, rank, vec_id, -negated_score)
            for rank, (negated_score, vec_id) in enumerate(sorted(sort_keys)[:k], 1)
        ]
    return sorted(results)


@pytest.mark.parametrize("largest", [1, 1000, 2**29, 2**40])
def test_tiled_top_k_matches_brute_force_with_ties_and_overflow(spark, largest):
    rows = list(
        enumerate(
            np.random.default_rng(largest)
            .integers(-largest, largest + 1, (300, 10))
            .tolist()
        )
    )
    actual_df = top_k(
        create_vectors_df(spark, rows[::20]),
        create_vectors_df(spark, rows),
        5,
        True,
        3,
        tile_queries=4,
        tile_candidates=100,
    )
    assert to_sorted_tuples(actual_df) == brute_force_top_k(rows[::20], rows, 5)


def test_bounds_prune_most_candidates_when_leading_dimensions_dominate():
    vectors = np.rint(
        np.random.default_rng(0).normal(size=(5000, 64)) * 1000 * 0.9 ** np.arange(64)
    )
    indices, scores = VerticalVectors(vectors, 16).contenders(vectors[0], 10)
    assert (
        len(indices) < 50 and sorted(scores)[-10:] == sorted(vectors @ vectors[0])[-10:]
    )


def test_top_k_handles_edge_case_vectors(spark):
    valid_rows = [(1, [1, 2]), (2, [1, 2]), (3, []), (4, [5]), (5, [-1, 0, 9])]
    vectors_df = create_vectors_df(
        spark,
        [*valid_rows, (1, [1, 2]), (4, [6]), (6, None), (7, [1, None]), (None, [3, 3])],
    )
    assert to_sorted_tuples(
        top_k(vectors_df, vectors_df, exclude_same_id=True)
    ) == brute_force_top_k(valid_rows, valid_rows, 10)
    assert (
        top_k(vectors_df, create_vectors_df(spark, [])).count()
        == top_k(create_vectors_df(spark, []), vectors_df).count()
        == 0
    )


def test_quantize_rounds_down_and_returns_null_for_non_finite_values(spark):
    rows = enumerate([[0.5, -0.0001], [math.nan], [-math.inf], [1.0, None], None])
    quantized_df = create_local_df(spark, rows, "id int, vector array<float>").select(
        "id", quantize(F.col("vector"), 1024)
    )
    assert to_sorted_tuples(quantized_df) == [
        (0, [512, -1]),
        (1, None),
        (2, None),
        (3, None),
        (4, None),
    ]


def test_query_matches_reference_sql_without_cross_join(spark, medium_input):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{medium_input}/embeddings.parquet").create_view(
            "embeddings"
        )
        expected = connection.sql(NEAREST_EMBEDDINGS_SQL).to_arrow_table()
    actual_df = nearest_embeddings(spark, medium_input)
    assert_same_rows(actual_df, expected)
    assert "Join" not in get_physical_plan(
        actual_df
    ) and "Cartesian" not in get_physical_plan(actual_df)
