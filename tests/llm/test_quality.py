"""Tests for the quality classifier. The low-quality texts are synthetic."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tallywatt.llm import quality
from tallywatt.llm.quality import FtrlOptimizer, QualityClassifier
from tests.llm.corpora import (
    assert_preserves_columns,
    documents,
    edge_case_rows,
    random_text,
    with_colliding_columns,
    words,
)
from tests.support import make_df, collect_sorted

LABEL_SCHEMA = "doc_id long, quality int"


def test_learns_from_word_order_alone_across_shards(spark):
    phrases = "now buy", "buy now"
    docs = documents(
        spark,
        [
            (n, f"{random_text(n, 4)} {phrases[n % 2]} {random_text(-n - 1, 4)}")
            for n in range(4400)
        ],
    )
    labels = make_df(
        spark, LABEL_SCHEMA, [(doc_id, doc_id % 2) for doc_id in range(4200)]
    )
    model = QualityClassifier.train(docs, labels)
    held_out_scores = collect_sorted(
        model.score(docs.where("doc_id >= 4200")), "doc_id", "score"
    )
    assert [score > 0.5 for _, score in held_out_scores] == [
        doc_id % 2 == 1 for doc_id, _ in held_out_scores
    ]

    retrained_model = QualityClassifier.train(docs.repartition(7), labels.union(labels))
    assert (
        collect_sorted(
            retrained_model.score(docs.where("doc_id >= 4200")), "doc_id", "score"
        )
        == held_out_scores
    )


def test_detects_repetition_of_unseen_words(spark):
    texts = [
        " ".join(word for word in words(seed, 12) for _ in range(2 - seed % 2))
        for seed in range(60)
    ]
    docs = documents(spark, enumerate(texts))
    labels = make_df(spark, LABEL_SCHEMA, [(n, n % 2) for n in range(40)])
    scores = collect_sorted(
        QualityClassifier.train(docs, labels).score(docs), "doc_id", "score"
    )
    assert [round(score) for _, score in scores] == [0, 1] * 30


def test_ftrl_converges_to_positive_rate_and_keeps_weak_features_at_zero():
    examples = [(np.array([0, 1]), np.array([1, 1e-6]))] * 4
    weights = FtrlOptimizer().fit(examples, [1, 1, 0, 1])
    assert weights[0] == pytest.approx(np.log(3), abs=0.05)
    assert np.flatnonzero(weights).tolist() == [0]


def reference_ftrl(examples, labels, epochs, alpha, beta, l1, l2):
    """Fit weights with FTRL-Proximal (McMahan et al., 2013), updating one coordinate at a time."""
    z, n = Counter(), Counter()

    def get_weight(i):
        return (
            0
            if abs(z[i]) <= l1
            else (math.copysign(l1, z[i]) - z[i])
            / ((beta + math.sqrt(n[i])) / alpha + l2)
        )

    for example, label in list(zip(examples, labels, strict=True)) * epochs:
        error = (
            1 / (1 + math.exp(-sum(get_weight(i) * x for i, x in example.items())))
            - label
        )
        for i, x in example.items():
            z[i] += error * x - (
                math.sqrt(n[i] + (error * x) ** 2) - math.sqrt(n[i])
            ) / alpha * get_weight(i)
            n[i] += (error * x) ** 2
    return [get_weight(i) for i in range(30)]


def test_ftrl_matches_reference_implementation():
    rng = random.Random(0)
    optimizer = FtrlOptimizer(alpha=0.3, epochs=20)
    examples = [
        {feature: rng.random() for feature in rng.sample(range(30), 4)}
        for _ in range(200)
    ]
    labels = [int(rng.random() < min(example) / 15) for example in examples]
    weights = optimizer.fit(
        [(np.array([*example]), np.array([*example.values()])) for example in examples],
        labels,
    )
    assert weights[:30] == pytest.approx(
        reference_ftrl(examples, labels, **optimizer._asdict()), abs=1e-9
    )


def test_scores_match_sigmoid_of_dot_product_and_sampling_excludes_unmatched_labels(
    spark,
):
    texts = [
        f"{random_text(doc_id, 5)} {('junk', 'fine')[doc_id % 2]}"
        for doc_id in range(20)
    ]
    docs = documents(spark, enumerate(texts))
    labels = make_df(spark, LABEL_SCHEMA, [(n, n % 2) for n in range(50_000)])
    model = QualityClassifier.train(docs, labels, sample_rows=20)

    weights = Counter(
        dict(zip(model.features.tolist(), model.weights.tolist(), strict=True))
    )
    for doc_id, score in collect_sorted(model.score(docs), "doc_id", "score"):
        features, values, _ = quality._extract_features(
            pa.array([texts[doc_id]]), model.order
        )
        margin = sum(
            weights[feature] * value
            for feature, value in zip(features.tolist(), values, strict=True)
        )
        assert (
            score == pytest.approx(1 / (1 + math.exp(-margin)), rel=1e-4)
            and round(score) == doc_id % 2
        )


def test_handles_edge_case_rows_and_colliding_columns(spark):
    docs = with_colliding_columns(documents(spark, edge_case_rows()))
    labels = [
        (1, 0),
        (2, 0),
        (4, 1),
        (4, 1),
        (5, 0),
        (5, 1),
        (6, None),
        (None, 1),
        (8, 1),
        (77, 0),
    ]
    scored_df = QualityClassifier.train(
        docs, with_colliding_columns(make_df(spark, LABEL_SCHEMA, labels))
    ).score(docs)
    scores = collect_sorted(scored_df, "doc_id", "score")
    assert len(scores) == len(edge_case_rows()) and all(
        0 <= score <= 1 for _, score in scores
    )
    score_by_id = dict(scores)
    assert score_by_id[1] == score_by_id[2] == score_by_id[3] < 0.5 < score_by_id[8]
    assert_preserves_columns(scored_df, "score")


def test_handles_empty_inputs(spark):
    model = QualityClassifier.train(
        documents(spark, []), make_df(spark, LABEL_SCHEMA, [])
    )
    assert collect_sorted(
        model.score(documents(spark, [(1, "a"), (2, None)])), "score"
    ) == [(0.5,), (0.5,)]
    assert model.score(documents(spark, [])).count() == 0
