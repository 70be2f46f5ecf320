"""Tests for the bidirectional GRU and the language identifier built on it. All languages are synthetic."""

from itertools import batched

import numpy as np
import pytest

from tallywatt.llm.language_id import LanguageIdentifier
from tallywatt.llm.recurrent import PADDING, BidirectionalGru
from tests.llm.corpora import (
    assert_preserves_columns,
    documents,
    edge_case_rows,
    random_text,
    with_colliding_columns,
)
from tests.support import make_df, collect_sorted

LABELLED_SCHEMA = "text string, lang string"

# The first two languages have identical letter frequencies, so only letter order distinguishes them.
SYLLABLES = {
    "down": ["cb", "ba", "ac"],
    "up": ["bc", "ab", "ca"],
    "wide": ["да", "не", "то"],
}


def sample(lang, seed, count=40):
    return random_text(seed, count, letters=SYLLABLES[lang], lengths=(1, 3))


@pytest.fixture(scope="module")
def training():
    rows = [(sample(lang, seed), lang) for lang in SYLLABLES for seed in range(60)]
    return [*rows, (None, "none"), ("123", "digits"), ("abc", None)]


@pytest.fixture(scope="module")
def identifier(spark, training):
    return LanguageIdentifier.train(
        with_colliding_columns(make_df(spark, LABELLED_SCHEMA, training))
    )


def test_backpropagation_matches_finite_differences():
    rng = np.random.default_rng(1)
    network = BidirectionalGru(
        *(weights.astype(float) for weights in BidirectionalGru.random(3, 2, rng))
    )
    sequences = np.array([[1, 2], [2, 0], [1, PADDING], [0, PADDING]])
    labels = np.array([0, 1])

    def compute_loss():
        return -np.log(
            network.probabilities(sequences)[labels, :, [0, 1]].T[sequences != PADDING]
        ).mean()

    for weights, gradient in zip(
        network, network.gradient(sequences, labels), strict=True
    ):
        step = 1e-6 * rng.normal(size=weights.shape)
        if weights is network.embedding:
            step[:, :, PADDING] = 0
        loss_before = compute_loss()
        weights += step
        assert compute_loss() - loss_before == pytest.approx(
            (gradient * step).sum(), rel=1e-3
        )


def reference_probabilities(network, data):
    """Yield each byte's class probabilities from a reference GRU that processes one byte at a time."""

    def softsign(values):
        return values / (1 + abs(values))

    def iter_hidden_states(direction, symbols):
        state = np.zeros(network.recurrence.shape[-1])
        for symbol in symbols:
            input_proj = network.embedding[direction, :, symbol]
            hidden_proj = state @ network.recurrence[direction]
            update_gate, reset_gate = (
                1 + softsign(input_proj[:2] + hidden_proj[:2])
            ) / 2
            state = (1 - update_gate) * state + update_gate * softsign(
                input_proj[2] + reset_gate * hidden_proj[2]
            )
            yield state

    for forward, backward in zip(
        iter_hidden_states(0, data),
        [*iter_hidden_states(1, data[::-1])][::-1],
        strict=True,
    ):
        exp_logits = np.exp(
            network.readout[0] @ forward
            + network.readout[1] @ backward
            + network.bias[:, 0]
        )
        yield exp_logits / exp_logits.sum()


def test_labels_and_pooled_scores_match_reference_network(spark, identifier):
    texts = [
        "b",
        sample("wide", 1, 3) + sample("up", 1, 5),
        sample("down", 2, 70) + sample("wide", 2, 30),
    ]
    for row in identifier.predict(documents(spark, enumerate(texts))).collect():
        segments = batched(row.text.encode(), identifier.segment_bytes)
        expected_probs = np.array(
            [
                probs
                for segment in segments
                for probs in reference_probabilities(identifier.network, segment)
            ]
        )
        assert list(row.byte_langs) == expected_probs.argmax(axis=1).tolist()
        assert (
            row.lang_pred == identifier.languages[expected_probs.mean(axis=0).argmax()]
        )
        assert row.score == pytest.approx(expected_probs.mean(axis=0).max(), rel=1e-4)


def test_training_uses_ends_of_long_texts(spark):
    rows = [
        ("12 " * 700 + sample(lang, seed, 400), lang)
        for lang in SYLLABLES
        for seed in range(3)
    ]
    identifier = LanguageIdentifier.train(
        make_df(spark, LABELLED_SCHEMA, rows), segment_bytes=32
    )
    predictions_df = identifier.predict(
        make_df(
            spark, LABELLED_SCHEMA, [(sample(lang, 99), lang) for lang in SYLLABLES]
        )
    )
    assert collect_sorted(predictions_df, "lang", "lang_pred") == [
        (lang, lang) for lang in SYLLABLES
    ]


def test_padding_does_not_affect_probabilities():
    network = BidirectionalGru.random(4, 3, np.random.default_rng(1))
    padded_probs = network.probabilities(np.array([[5], [6], [PADDING], [PADDING]]))
    assert padded_probs[:, :2] == pytest.approx(
        network.probabilities(np.array([[5], [6]]))
    )


def test_classifies_held_out_texts(spark, identifier):
    rows = [
        (sample(lang, seed, 15), lang) for lang in SYLLABLES for seed in range(100, 140)
    ]
    predictions = identifier.predict(make_df(spark, LABELLED_SCHEMA, rows)).collect()
    assert identifier.languages == tuple(SYLLABLES)
    assert all(
        row.lang_pred == row.lang and 0.5 < row.score <= 1 for row in predictions
    )


def test_every_byte_is_labelled_and_contributes_to_score(spark, identifier):
    prefix = sample("down", 1, 2000)
    suffix = sample("up", 2, 3000)
    row = identifier.predict(documents(spark, [(1, prefix + suffix)])).first()
    assert (row.lang_pred, len(row.byte_langs)) == ("up", len(prefix + suffix))
    assert row.score == pytest.approx(0.6, abs=0.05)
    assert row.byte_langs[: len(prefix)].count(0) > 0.9 * len(prefix)


def test_training_is_independent_of_row_order_and_partitioning(spark, training):
    train_dfs = make_df(spark, LABELLED_SCHEMA, training), make_df(
        spark, LABELLED_SCHEMA, training[::-1] * 2
    ).repartition(5)
    baseline_network, reordered_network = (
        LanguageIdentifier.train(df, sample_rows=30, segment_bytes=16).network
        for df in train_dfs
    )
    assert all(map(np.array_equal, baseline_network, reordered_network))


def test_handles_edge_case_rows_and_colliding_columns(spark, identifier):
    predictions_df = identifier.predict(
        with_colliding_columns(documents(spark, [*edge_case_rows(), (13, "12 ½ 🙂")]))
    )
    assert predictions_df.count() == len(edge_case_rows()) + 1
    for text, lang, score in collect_sorted(
        predictions_df, "text", "lang_pred", "score"
    ):
        has_letter = any(map(str.isalpha, text or ""))
        assert (
            (lang in SYLLABLES and 0 < score <= 1)
            if has_letter
            else (lang, score) == ("und", 0)
        )
    assert_preserves_columns(predictions_df, "score", "lang_pred")


def test_handles_empty_input_and_single_language(spark, identifier):
    assert identifier.predict(documents(spark, [])).count() == 0
    for rows, expected in ([], ("und", 0)), ([("a", "only")], ("only", 1)):
        predictions_df = LanguageIdentifier.train(
            make_df(spark, LABELLED_SCHEMA, rows)
        ).predict(documents(spark, [(1, "b")]))
        assert collect_sorted(predictions_df, "lang_pred", "score") == [expected]
