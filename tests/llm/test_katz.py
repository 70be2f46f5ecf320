"""Tests for the Katz backoff language model."""

import random

import numpy as np
import pytest

from tallywatt.llm.katz import KatzModel
from tallywatt.llm.support import parcels
from tallywatt.llm.support.arrays import (
    representative_indices,
    lookup_indices,
    lookup_indices_prefiltered,
)
from tests.llm.brute_force import KatzReferenceModel
from tests.llm.corpora import (
    documents,
    sort_rows,
    edge_case_rows,
    with_colliding_columns,
)
from tests.support import collect_sorted


def zipf_rows(seed, count):
    rng = random.Random(seed)
    vocabulary = [f"w{rank}" for rank in range(1, 900)]
    weights = [rank**-1.2 for rank in range(1, 900)]
    return [
        (doc_id, " ".join(rng.choices(vocabulary, weights, k=rng.randrange(40))))
        for doc_id in range(count)
    ]


def assert_scores(scores_df, expected):
    for row, expected_row in zip(
        collect_sorted(scores_df), sort_rows(expected), strict=True
    ):
        assert (row[:3], row[3:]) == (
            expected_row[:3],
            pytest.approx(expected_row[3:], rel=1e-9, abs=1e-9),
        )


@pytest.mark.parametrize(
    ("order", "singletons_up_to", "fan_out"),
    [(1, 1, 1024), (3, 2, 2), (3, 3, 2), (4, 4, 1024)],
)
def test_sharded_model_matches_normalized_reference_model(
    spark, tmp_path, monkeypatch, order, singletons_up_to, fan_out
):
    monkeypatch.setattr(parcels, "FAN_OUT", fan_out)
    train_rows = zipf_rows(1, 250)
    eval_rows = zipf_rows(1, 20) + zipf_rows(2, 60)
    reference_model = KatzReferenceModel(
        [text for _, text in train_rows], order, singletons_up_to
    )
    for context, _ in reference_model.tokens(eval_rows[0][1]) + reference_model.tokens(
        "w1 w1 w2 unheard w1 w800"
    ):
        vocabulary = [*reference_model.followers[()], KatzReferenceModel.UNKNOWN]
        assert sum(
            reference_model.probability(context, word) for word in vocabulary
        ) == pytest.approx(1, abs=1e-12)

    path = str(tmp_path / "model")
    KatzModel.train(
        documents(spark, train_rows),
        order,
        singletons_up_to,
        path,
        block_bytes=4000,
        shard_tokens=1500,
    )
    scores_df = KatzModel.load(spark, path).score(
        documents(spark, eval_rows), block_bytes=1500, waves=2
    )
    assert_scores(scores_df, reference_model.scores(eval_rows))


@pytest.mark.parametrize("find", [lookup_indices, lookup_indices_prefiltered])
@pytest.mark.parametrize("count", [0, 1, 3, 5000, 40_000])
def test_lookup_returns_one_index_per_hash_despite_duplicates_and_shared_prefixes(
    count, find
):
    rng = np.random.default_rng(count)
    hash_pool = np.append(rng.integers(-(2**63), 2**63 - 1, count), np.arange(-20, 20))
    keys = rng.choice(hash_pool, count)
    lookup_keys = rng.choice(hash_pool, 9000)
    indices = find(lookup_keys, keys)
    representatives = representative_indices(keys)
    assert (keys[representatives] == keys).all() and len(set(representatives)) == len(
        set(keys)
    )
    assert ((indices >= 0) == np.isin(lookup_keys, keys)).all() and (
        keys[indices[indices >= 0]] == lookup_keys[indices >= 0]
    ).all()
    assert len(set(zip(lookup_keys, indices, strict=True))) == len(
        set(lookup_keys)
    ) and not len(find(lookup_keys[:0], keys))


def test_keeps_singleton_trigrams_by_default(spark):
    train_rows = [(1, "a b c"), (2, "d b e")]
    eval_rows = [(1, "a b c"), (2, "a b e")]
    scores_df = KatzModel.train(documents(spark, train_rows)).score(
        documents(spark, eval_rows)
    )
    # The two texts differ only in whether their middle trigram appears in the training data.
    (_, seen_score), (_, unseen_score) = collect_sorted(scores_df, "doc_id", "score")
    assert seen_score > unseen_score + 0.1
    assert_scores(
        scores_df,
        KatzReferenceModel([text for _, text in train_rows], 3, 3).scores(eval_rows),
    )


@pytest.mark.parametrize(("order", "singletons_up_to"), [(2, 2), (2, 1), (3, 3)])
def test_scores_include_training_rows_when_requested(spark, order, singletons_up_to):
    train_rows = zipf_rows(1, 60)
    eval_rows = zipf_rows(2, 30)
    model = KatzModel.train(
        documents(spark, train_rows), order, singletons_up_to, block_bytes=1000
    )
    scores_df = model.score(
        documents(spark, eval_rows), block_bytes=1000, waves=2, with_training_rows=True
    )
    assert_scores(
        scores_df,
        KatzReferenceModel(
            [text for _, text in train_rows], order, singletons_up_to
        ).scores(train_rows + eval_rows),
    )


def test_handles_edge_case_rows_and_colliding_columns(spark):
    train_rows = edge_case_rows() + [(20, "always the same")] * 9
    eval_rows = [*train_rows, (21, "always different")]
    model = KatzModel.train(with_colliding_columns(documents(spark, train_rows)))
    scores_df = model.score(with_colliding_columns(documents(spark, eval_rows)))
    assert_scores(
        scores_df,
        KatzReferenceModel([text for _, text in train_rows], 3, 3).scores(eval_rows),
    )


def test_handles_empty_input(spark):
    model = KatzModel.train(documents(spark, []))
    assert collect_sorted(model.score(documents(spark, [(1, "new words")]))) == [
        (1, 3, 0, 0.0, 0.0)
    ]
    assert collect_sorted(model.score(documents(spark, []))) == []
