"""Tests for detecting and removing benchmark contamination in documents."""

from unittest import mock

from tallywatt.llm.decontamination import (
    drop_contaminated,
    drop_contaminated_with_originals,
    find_contamination,
)
from tallywatt.llm.line_dedup import drop_repeated_lines
from tests.llm import brute_force
from tests.llm.corpora import (
    assert_preserves_columns,
    documents,
    sort_rows,
    edge_case_rows,
    random_text,
    with_colliding_columns,
    words,
)
from tests.support import make_df, get_physical_plan, collect_sorted

BENCHMARK_SCHEMA = "item_id long, text string"
RESULT_COLUMNS = ("doc_id", "item_id", "n_shared", "n_item_shingles")


def test_detects_full_truncated_and_split_items_of_varying_size_in_long_documents(
    spark,
):
    items, rows = [], []
    for size in (1, 3, 5, 6, 14, 24, 54, 300):
        item_words = words(size, size, letters="xyz", lengths=(5, 9))
        filler, cutoff = words(size + 1000, 3000), 4 + (size - 4) * 4 // 5
        variants = (
            item_words,
            item_words[:cutoff],
            item_words[: cutoff - 1],
            item_words[: size // 2 + 4] + filler + item_words[size // 2 :],
        )
        rows += [
            (10 * size + i, " ".join(filler + variant + filler).upper())
            for i, variant in enumerate(variants)
        ]
        items.append((size, " ".join(item_words)))
    docs_df = documents(spark, rows)
    benchmark_df = make_df(spark, BENCHMARK_SCHEMA, items)

    matches_df = find_contamination(docs_df, benchmark_df)
    expected = sort_rows(brute_force.contamination(rows, items))
    assert {141, 143, 541, 543} <= {row[0] for row in expected} and not {142, 542} & {
        row[0] for row in expected
    }
    assert collect_sorted(matches_df, *RESULT_COLUMNS) == expected
    assert "Exchange" not in get_physical_plan(matches_df)
    assert (
        collect_sorted(
            find_contamination(docs_df, benchmark_df, index_bytes=2000), *RESULT_COLUMNS
        )
        == expected
    )
    clean_ids = {row[0] for row in rows} - {row[0] for row in expected}
    assert {
        row.doc_id
        for row in drop_contaminated(docs_df, benchmark_df, index_bytes=2000).collect()
    } == clean_ids


def test_checks_originals_after_line_dedup_and_ignores_single_shared_line(spark):
    item_text = "\n".join(
        random_text(seed, count) for seed, count in enumerate([5, 30, 4])
    )
    rows = [(doc_id, f"{doc_id} {item_text} {doc_id}") for doc_id in range(10)] + [
        (10, random_text(0, 5))
    ]
    instruction = random_text(3, 12)
    rows += [
        (11, f"{instruction}\n{random_text(4, 40)}"),
        (12, random_text(5, 9)),
        (12, random_text(6, 9)),
        (None, random_text(7, 9)),
    ]
    deduped_df = drop_repeated_lines(documents(spark, rows)).checkpoint()
    benchmark_df = make_df(
        spark,
        BENCHMARK_SCHEMA,
        enumerate(
            [item_text, None, f"{instruction}\n{random_text(8, 30)}", random_text(5, 9)]
        ),
    )
    assert drop_contaminated(deduped_df, benchmark_df).count() == 14
    clean_df = drop_contaminated_with_originals(
        deduped_df, documents(spark, rows), benchmark_df
    )
    assert collect_sorted(clean_df, "doc_id", "text") == sort_rows(
        [rows[10], rows[11], rows[13], rows[14]]
    )


def test_handles_edge_case_rows_and_colliding_columns(spark):
    items = [
        (1, None),
        (2, " "),
        (None, random_text(1, 20)),
        (3, random_text(2, 15)),
        (3, random_text(2, 15)),
        (3, "X"),
    ]
    docs_df = with_colliding_columns(documents(spark, edge_case_rows()))
    benchmark_df = with_colliding_columns(make_df(spark, BENCHMARK_SCHEMA, items))
    actual = collect_sorted(find_contamination(docs_df, benchmark_df), *RESULT_COLUMNS)
    assert actual == sort_rows(brute_force.contamination(edge_case_rows(), items))
    clean_df = drop_contaminated(docs_df, benchmark_df)
    expected = [
        row for row in edge_case_rows() if not brute_force.contamination([row], items)
    ]
    assert collect_sorted(clean_df, "doc_id", "text") == sort_rows(expected)
    assert_preserves_columns(clean_df)


def test_large_benchmark_is_not_collected_to_driver(spark):
    items = [
        (1, None),
        (2, " "),
        (None, random_text(1, 20)),
        (3, random_text(2, 15)),
        (3, random_text(2, 15)),
        (3, "X"),
    ]
    docs_df = with_colliding_columns(documents(spark, edge_case_rows()))
    benchmark_df = make_df(spark, BENCHMARK_SCHEMA, items)
    with mock.patch.object(
        type(benchmark_df),
        "toArrow",
        side_effect=AssertionError("The items were collected"),
    ):
        matches_df = find_contamination(docs_df, benchmark_df, index_bytes=500)
        clean_df = drop_contaminated(docs_df, benchmark_df, index_bytes=500)
        assert find_contamination(
            documents(spark, [(1, None)]), benchmark_df, index_bytes=500
        ).isEmpty()
    assert (
        collect_sorted(matches_df, *RESULT_COLUMNS)
        == sort_rows(brute_force.contamination(edge_case_rows(), items))
        != []
    )
    assert matches_df.dtypes == find_contamination(docs_df, benchmark_df).dtypes
    expected = [
        row for row in edge_case_rows() if not brute_force.contamination([row], items)
    ]
    assert collect_sorted(clean_df, "doc_id", "text") == sort_rows(expected)
    assert_preserves_columns(clean_df)


def test_empty_documents_or_benchmark_produce_no_matches(spark):
    for rows, items in ([], [(1, "a")]), ([(1, "a")], []), ([(1, None)], [(1, "a")]):
        assert (
            collect_sorted(
                find_contamination(
                    documents(spark, rows), make_df(spark, BENCHMARK_SCHEMA, items)
                ),
                *RESULT_COLUMNS,
            )
            == []
        )
