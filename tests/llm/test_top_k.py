"""Tests for exact top-k vector search."""

import math
import random
from fractions import Fraction

import pytest

from tallywatt.llm.top_k import quantize, top_k
from tests.llm.corpora import with_colliding_columns
from tests.support import make_df, collect_sorted

EMBEDDING_SCHEMA = "vec_id long, embedding array<double>"


def brute_force_top_k(rows, k):
    vectors = [
        (vec_id, [math.floor(256 * Fraction(x)) for x in embedding])
        for vec_id, embedding in rows
    ]
    matches = []
    for query_id, query in vectors:
        scores = [
            (sum(x * y for x, y in zip(query, vector, strict=False)), -vec_id)
            for vec_id, vector in vectors
        ]
        top_scores = sorted(
            (pair for pair in scores if pair[1] != -query_id), reverse=True
        )[:k]
        matches += [
            (query_id, rank, -negated_id, score)
            for rank, (score, negated_id) in enumerate(top_scores, 1)
        ]
    return [
        (*ids, score if -(2**63) <= score < 2**63 else None, str(score))
        for *ids, score in sorted(matches)
    ]


def run_top_k(spark, rows, k, **options):
    vectors = with_colliding_columns(
        quantize(with_colliding_columns(make_df(spark, EMBEDDING_SCHEMA, rows)))
    )
    return collect_sorted(top_k(vectors, vectors, k, **options))


def test_matches_brute_force_with_many_tiles_and_ties(spark):
    rng = random.Random(1)
    rows = [
        (vec_id, [rng.randint(-9, 9) / 200 for _ in range(3)]) for vec_id in range(80)
    ]
    rows += [(vec_id, [0.02, 0.02, 0.0]) for vec_id in range(-40, 0)] + [
        (99, [0.0, 0.0, 0.0])
    ]
    assert run_top_k(spark, rows, 5, tile=(50, 30), bin_bits=4) == brute_force_top_k(
        rows, 5
    )


def test_handles_edge_case_vectors_and_scores_beyond_double_precision(spark):
    valid_rows = [
        (1, [1e6 + 0.01, 1.0]),
        (2, [-1e6 - 0.01, 0.01]),
        (3, [0.5]),
        (3, [0.5]),
        (4, []),
    ]
    invalid_rows = [
        (5, None),
        (6, [None, 1.0]),
        (7, [math.nan]),
        (8, [-math.inf]),
        (None, [1.0]),
        (9, [math.inf]),
    ]
    assert run_top_k(
        spark, valid_rows + invalid_rows, 5, bin_bits=20
    ) == brute_force_top_k(valid_rows, 5)


@pytest.mark.parametrize(
    "huge", [[1.0], [9e6], [9e7, 9e7, -2e8, 1e17], [1e30, 1e30, -1e30, -2e37, 1.7e308]]
)
def test_includes_large_magnitude_vectors_as_queries_and_candidates(spark, huge):
    rows = [
        (1, [0.5, 1.0]),
        (2, [-0.25, 0.01]),
        (3, [0.0, 2.0]),
        (3, [0.0, 2.0]),
        (4, []),
    ]
    rows += [(vec_id, [x, vec_id / 256]) for vec_id, x in enumerate(huge, 10)]
    actual = run_top_k(spark, rows, 7, tile=(4, 9), bin_bits=20)
    assert actual == brute_force_top_k(rows, 7)
    assert {type(score) for *_, score, _ in actual} - {type(None)} == {int}


@pytest.mark.parametrize("rows", [[], [(1, [0.01])], [(1, [1e30])]])
def test_returns_no_rows_without_candidates(spark, rows):
    assert run_top_k(spark, rows, 5) == []
