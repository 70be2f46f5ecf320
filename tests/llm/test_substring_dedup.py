"""Tests for substring deduplication over sliding word windows."""

import pytest

from tallywatt.llm.substring_dedup import remove_repeated_windows
from tallywatt.llm.support import parcels
from tests.llm import brute_force
from tests.llm.corpora import (
    assert_preserves_columns,
    documents,
    sort_rows,
    edge_case_rows,
    random_text,
    with_colliding_columns,
)
from tests.support import get_physical_plan, collect_sorted

RESULT_COLUMNS = ("doc_id", "text", "n_words", "n_removed")


def test_keeps_first_occurrence_and_respects_document_boundaries(spark):
    rows = [
        (2, "x a  b\nc y"),
        (1, "a b c"),
        (3, "A b c"),
        (4, "z z z z z"),
        (5, "a b"),
        (6, "c"),
    ]
    assert collect_sorted(
        remove_repeated_windows(documents(spark, rows), window=3), *RESULT_COLUMNS
    ) == [
        (1, "a b c", 3, 0),
        (2, "x y", 5, 3),
        (3, "A b c", 3, 0),
        (4, "z", 5, 4),
        (5, "a b", 2, 0),
        (6, "c", 1, 0),
    ]


@pytest.mark.parametrize("fan_out", [1024, 3], ids=["direct", "relayed"])
def test_matches_brute_force_across_many_blocks_and_shuffles_texts_once(
    spark, monkeypatch, fan_out
):
    monkeypatch.setattr(parcels, "FAN_OUT", fan_out)
    rows = [
        (doc_id, random_text(doc_id, 40, letters="abc", lengths=(1, 2)))
        for doc_id in range(200)
    ]
    rows += [(doc_id, rows[7][1]) for doc_id in range(-50, 0)]
    result_df = remove_repeated_windows(
        documents(spark, rows), window=5, block_bytes=4000
    )
    assert sort_rows(map(tuple, result_df.collect())) == sort_rows(
        brute_force.substring_dedup(rows, 5)
    )
    assert get_physical_plan(result_df).count("ReusedExchange") == 2


def test_handles_edge_case_rows_and_colliding_columns(spark):
    result_df = remove_repeated_windows(
        with_colliding_columns(documents(spark, edge_case_rows()))
    )
    assert collect_sorted(result_df, *RESULT_COLUMNS) == sort_rows(
        brute_force.substring_dedup(edge_case_rows(), 20)
    )
    assert_preserves_columns(result_df, "n_removed")


def test_handles_empty_input_and_null_text(spark):
    assert (
        collect_sorted(remove_repeated_windows(documents(spark, [])), *RESULT_COLUMNS)
        == []
    )
    assert collect_sorted(
        remove_repeated_windows(documents(spark, [(1, None)])), *RESULT_COLUMNS
    ) == [(1, "", 0, 0)]
