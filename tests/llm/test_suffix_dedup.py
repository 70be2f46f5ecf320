"""Tests for suffix array construction and suffix-array-based deduplication of byte sequences."""

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import size

from tallywatt.llm import suffix_dedup
from tallywatt.llm.suffix_array import build_suffix_arrays
from tallywatt.llm.suffix_dedup import remove_repeated_bytes
from tests.llm import brute_force
from tests.llm.corpora import (
    assert_preserves_columns,
    documents,
    replace_random_words,
    sort_rows,
    edge_case_rows,
    random_text,
    with_colliding_columns,
)
from tests.support import collect_sorted


def results(df):
    return collect_sorted(df, "doc_id", "n_bytes", "n_removed", size("removed"), "kept")


@given(
    st.lists(
        st.text("ab", max_size=50).map(str.encode) | st.binary(max_size=30), max_size=5
    )
)
@settings(deadline=None, max_examples=300)
def test_suffix_arrays_sort_the_suffixes_of_each_string(strings):
    expected = []
    for string in strings:
        expected += [
            len(expected) + start
            for start in sorted(range(len(string)), key=lambda offset: string[offset:])
        ]
    sizes = np.array(list(map(len, strings)), np.int64)
    assert (
        build_suffix_arrays(np.frombuffer(b"".join(strings), np.uint8), sizes).tolist()
        == expected
    )


def test_removes_all_occurrences_and_merges_adjacent_spans(spark):
    rows = [
        (1, "<abcdWXYZ>"),
        (2, "abcd-WXYZ"),
        (3, "abc"),
        (4, "d qqqqq"),
        (5, "123é"),
        (6, "123è"),
    ]
    assert collect_sorted(
        remove_repeated_bytes(documents(spark, rows), length=4),
        "doc_id",
        "removed",
        "kept",
    ) == [
        (1, [(1, 9)], b"<>"),
        (2, [(0, 4), (5, 9)], b"-"),
        (3, [], b"abc"),
        (4, [(2, 7)], b"d "),
        (5, [(0, 4)], b"\xa9"),
        (6, [(0, 4)], b"\xa8"),
    ]


def test_splits_skewed_anchors_without_missing_duplicates(spark):
    passages = random_text(0, 8), random_text(1, 14), "ab" * 24
    rows = [
        (
            n,
            f"{random_text(n, 9, letters='ab')} {passages[n % 3]} {random_text(-n - 99, 9, letters='ab')}",
        )
        for n in range(90)
    ]
    result_df = remove_repeated_bytes(
        documents(spark, rows), length=60, shard_excerpts=2
    )
    assert results(result_df) == sort_rows(brute_force.suffix_dedup(rows, 60))


def test_near_duplicate_cluster_emits_at_most_one_span_per_excerpt(spark, monkeypatch):
    original_fn = suffix_dedup._repeated_spans
    counts = []

    def spy_repeated_spans(texts_df, length, anchor_lengths, *args):
        spans_df = original_fn(texts_df, length, anchor_lengths, *args)
        batch = texts_df.toArrow().combine_chunks().to_batches()[0]
        ((excerpts, *_),) = suffix_dedup._anchor_windows(
            length, anchor_lengths[0], *batch.columns
        )
        counts.append((spans_df.count(), len(excerpts)))
        return spans_df

    monkeypatch.setattr(suffix_dedup, "_repeated_spans", spy_repeated_spans)
    rows = [
        (doc_id, replace_random_words(random_text(0, 60), doc_id, 1))
        for doc_id in range(80)
    ]
    result_df = remove_repeated_bytes(
        documents(spark, rows), length=60, shard_excerpts=4
    )

    assert results(result_df) == sort_rows(brute_force.suffix_dedup(rows, 60))
    assert len(counts) > 1 and all(
        n_spans <= n_excerpts for n_spans, n_excerpts in counts
    )


def test_handles_edge_case_rows_and_colliding_columns(spark):
    result_df = remove_repeated_bytes(
        with_colliding_columns(documents(spark, edge_case_rows()))
    )
    assert results(result_df) == sort_rows(
        brute_force.suffix_dedup(edge_case_rows(), 400)
    )
    assert_preserves_columns(result_df, "n_removed", "kept")


def test_empty_input_returns_no_rows(spark):
    assert results(remove_repeated_bytes(documents(spark, []))) == []
