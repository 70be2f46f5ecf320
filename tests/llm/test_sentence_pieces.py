"""Tests for SentencePiece encoding and decoding."""

import os

import pytest
import sentencepiece

from tallywatt.llm import queries
from tallywatt.llm.sentence_pieces import Tokenizer
from tests.llm.corpora import (
    assert_preserves_columns,
    documents,
    edge_case_rows,
    random_text,
    with_colliding_columns,
    words,
)
from tests.support import make_df, collect_sorted


@pytest.fixture(scope="module")
def tokenizer():
    return queries.load_tokenizer()


def test_bpe_encoding_matches_sentencepiece_and_round_trips(spark, tokenizer):
    reference = sentencepiece.SentencePieceProcessor(
        os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE)
    )
    alphabets = "etaoinshr", "aa   ", "=-*. \n", "éßñ日本語🙂𝔘\t\r", "0123,"
    texts = [
        random_text(seed, 30, letters=letters, lengths=(0, 25))
        for letters in alphabets
        for seed in range(30)
    ]
    rows = [
        *edge_case_rows(),
        *enumerate([*texts, " ", " " * 45 + "x ", "<s> <unk> <0x41>", "e" * 5000]),
    ]
    encoded_df = tokenizer.encode(
        with_colliding_columns(documents(spark, rows)), verify=True
    )
    decoded_rows = tokenizer.decode(
        encoded_df.withColumnRenamed("text", "original")
    ).collect()
    assert len(decoded_rows) == len(rows)
    for row in decoded_rows:
        assert (row.text, row.token_ids, row.round_trip) == (
            row.original or "",
            reference.encode(row.text),
            True,
        )
    assert_preserves_columns(encoded_df, "token_ids")


def test_literal_word_boundary_marker_round_trips(spark, tokenizer):
    assert collect_sorted(
        tokenizer.decode(tokenizer.encode(documents(spark, [(1, "▁a ▁")]))), "text"
    ) == [("▁a ▁",)]


def test_unigram_model_selects_most_likely_segmentation(spark):
    scores = {
        " ": -1.1,
        "a": -2.3,
        "b": -2.1,
        " a": -2.9,
        "ab": -3.2,
        "bab": -5.6,
        "aba": -4.05,
        " bb": -5.5,
    }
    vocab = {
        piece: (token_id, scores[piece]) for token_id, piece in enumerate(scores, 256)
    }
    model = Tokenizer(vocab, range(256), by_merges=False)

    def get_best_score(suffix):
        return max(
            (
                scores[piece] + get_best_score(suffix[len(piece) :])
                for piece in scores
                if suffix.startswith(piece)
            ),
            default=0,
        )

    rows = list(enumerate(words(1, 100, letters="ab", lengths=(1, 9))))
    for text, token_ids in collect_sorted(
        model.encode(documents(spark, rows)), "text", "token_ids"
    ):
        pieces = [list(scores)[token_id - 256] for token_id in token_ids]
        assert ("".join(pieces), sum(map(scores.get, pieces))) == (
            f" {text}",
            pytest.approx(get_best_score(f" {text}")),
        )
    assert collect_sorted(model.encode(documents(spark, [(1, "é")])), "token_ids") == [
        ([256, 0xC3, 0xA9],)
    ]


def test_decode_handles_null_special_and_invalid_token_ids(spark, tokenizer):
    word_id = tokenizer.pieces[" word"][0]
    rows = [
        (1, None),
        (2, []),
        (3, [1, word_id, None, -5, 10**12, 2]),
        (4, [tokenizer.byte_ids[0xFF]]),
    ]
    decoded_df = tokenizer.decode(
        make_df(spark, "doc_id long, token_ids array<long>", rows)
    )
    assert collect_sorted(decoded_df, "doc_id", "text") == [
        (1, ""),
        (2, ""),
        (3, "word"),
        (4, "�"),
    ]


def test_handles_empty_input_and_null_text(spark, tokenizer):
    assert tokenizer.decode(tokenizer.encode(documents(spark, []))).count() == 0
    assert collect_sorted(
        tokenizer.encode(documents(spark, [(1, None)]), verify=True)
    ) == [(1, None, [], True)]


def test_invalid_utf8_uses_byte_fallback(spark, tokenizer):
    # Deliberately malformed UTF-8: an invalid byte, an unexpected continuation byte, and a truncated sequence.
    docs = spark.sql(
        "SELECT string(col) AS text FROM explode(array(X'6869FF206869', X'8068', X'68C3A9A9E282'))"
    )
    actual = collect_sorted(
        tokenizer.encode(docs, verify=True), "round_trip", "token_ids"
    )
    assert [round_trip for round_trip, _ in actual] == [True] * 3
    assert {tokenizer.byte_ids[byte] for byte in b"\xff\x80\xa9\xe2\x82"} <= {
        token_id for _, ids in actual for token_id in ids
    }
