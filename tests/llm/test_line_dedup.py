"""Tests for line-level deduplication across documents."""

import random
import re
from functools import partial

import pytest

from tallywatt.llm.line_dedup import BROADCAST_BYTES, drop_repeated_lines
from tests.llm import brute_force
from tests.llm.corpora import (
    assert_preserves_columns,
    documents,
    sort_rows,
    edge_case_rows,
    with_colliding_columns,
)
from tests.support import get_physical_plan, collect_sorted

RESULT_COLUMNS = ("doc_id", "text", "n_lines", "n_dropped")


@pytest.fixture(params=[BROADCAST_BYTES, 0], ids=["in place", "in blocks"])
def drop_lines(request):
    return partial(drop_repeated_lines, broadcast_bytes=request.param)


def test_drops_lines_found_in_ten_documents_ignoring_case_and_padding(
    spark, drop_lines
):
    rows = [(doc_id, f"Nine\n own {doc_id}\n\n\tMENU \r") for doc_id in range(9)] + [
        (9, "menu\n" + "often\n" * 12)
    ]
    expected = [(doc_id, f"Nine\n own {doc_id}\n", 4, 1) for doc_id in range(9)] + [
        (9, "often\n" * 12, 14, 1)
    ]
    assert (
        collect_sorted(drop_lines(documents(spark, rows)), *RESULT_COLUMNS) == expected
    )


@pytest.mark.parametrize("options", [{}, {"keep_first": True, "min_length": 3}])
def test_matches_brute_force_across_many_blocks(spark, drop_lines, options):
    rng = random.Random(1)
    lines = ["hot line"] * 150 + [
        "".join(rng.choices("aAéÉ \t", k=4)) for _ in range(300)
    ]
    rows = [
        (doc_id, "\n".join(rng.choices(lines, k=5)))
        for doc_id in rng.sample(range(999), 200)
    ]
    result_df = drop_lines(
        documents(spark, rows), min_docs=4, block_bytes=2000, **options
    )
    assert collect_sorted(result_df, *RESULT_COLUMNS) == sort_rows(
        brute_force.line_dedup(rows, 4, **options)
    )


def test_hot_line_uses_a_single_salted_shuffle(spark):
    rows = [(doc_id, f"footer\nown {doc_id}") for doc_id in range(400)]
    result_df = drop_repeated_lines(
        documents(spark, rows), keep_first=True, block_bytes=1000, broadcast_bytes=0
    )
    assert [row.doc_id for row in result_df.collect() if not row.n_dropped] == [0]
    final_plan = get_physical_plan(result_df).partition("Initial Plan")[0]
    assert (
        len(re.findall(r"- Exchange hashpartitioning\(key#\d+, lane#", final_plan)) == 1
    )


@pytest.mark.parametrize(
    ("broadcast_bytes", "moves_texts"), [(3200, False), (3199, True)]
)
def test_shuffles_texts_only_when_duplicates_exceed_broadcast_limit(
    spark, broadcast_bytes, moves_texts
):
    rows = [
        (doc_id, f"shared {doc_id % 100}\nown {doc_id}") for doc_id in range(200)
    ] * 2
    result_df = drop_repeated_lines(
        documents(spark, rows),
        min_docs=2,
        keep_first=True,
        broadcast_bytes=broadcast_bytes,
    )
    assert ("Exchange" in get_physical_plan(result_df)) == moves_texts
    assert collect_sorted(result_df, *RESULT_COLUMNS) == sort_rows(
        brute_force.line_dedup(rows, 2, keep_first=True)
    )


def test_compares_invalid_utf8_as_raw_bytes(spark, drop_lines):
    # Deliberately malformed input: the lines end in different invalid UTF-8 bytes.
    docs = spark.sql(
        "SELECT pos AS doc_id, string(col) AS text FROM posexplode(array(X'61FF0A62FF', X'41FF0A62FE'))"
    )
    assert collect_sorted(drop_lines(docs, min_docs=2).selectExpr("hex(text)")) == [
        ("62FE",),
        ("62FF",),
    ]


def test_handles_edge_case_rows_and_colliding_columns(spark, drop_lines):
    result_df = drop_lines(
        with_colliding_columns(documents(spark, edge_case_rows())),
        min_docs=2,
        keep_first=True,
    )
    assert collect_sorted(result_df, *RESULT_COLUMNS) == sort_rows(
        brute_force.line_dedup(edge_case_rows(), 2, keep_first=True)
    )
    assert_preserves_columns(result_df, "n_lines")


def test_passes_through_columns_of_any_type(spark, drop_lines):
    extra_cols = (
        "timestamp_seconds(7) AS at",
        "map('a', array(struct(timestamp_seconds(7), 1.5))) AS deep",
        "NULL AS void",
    )
    docs = documents(spark, [(1, "a")]).selectExpr("*", *extra_cols)
    assert drop_lines(docs).select(docs.columns).collect() == docs.collect()


def test_empty_input_returns_no_rows(spark, drop_lines):
    assert collect_sorted(drop_lines(documents(spark, [])), *RESULT_COLUMNS) == []
