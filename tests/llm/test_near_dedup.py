"""Tests for near-duplicate clustering."""

from tallywatt.llm import near_dedup
from tallywatt.llm.chosen_path import ChosenPathForest
from tallywatt.llm.near_dedup import drop_near_duplicates, find_near_duplicates
from tallywatt.llm.support.tasks import map_groups
from tests.llm import brute_force
from tests.llm.corpora import (
    assert_preserves_columns,
    documents,
    replace_random_words,
    sort_rows,
    edge_case_rows,
    random_text,
    with_colliding_columns,
    words,
)
from tests.support import collect_sorted

RESULT_COLUMNS = ("doc_id", "n_shingles", "component_id", "kept")


def test_matches_pairs_at_threshold_and_rejects_pairs_just_below(spark):
    rows = []
    for pair_id in range(150):
        tokens = words(pair_id, 104)
        rows += [
            (2 * pair_id, " ".join(tokens)),
            (2 * pair_id + 1, " ".join(tokens[: 89 if pair_id < 100 else 88])),
        ]
    rows += [(300, "Two words"), (301, "two\n WORDS"), (302, "two words more")]
    actual = collect_sorted(
        find_near_duplicates(documents(spark, rows), threshold=0.85), *RESULT_COLUMNS
    )
    assert [doc_id for doc_id, *_, is_kept in actual if not is_kept] == [
        *range(1, 200, 2),
        301,
    ]
    assert actual == sort_rows(brute_force.near_dedup(rows, 85))


def test_oversized_clusters_chains_and_templates_match_brute_force(spark):
    original = random_text(1, 150)
    template = random_text(2, 40)
    chain_words = words(3, 600)
    texts = [replace_random_words(original, seed, 1 + seed % 4) for seed in range(120)]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 420, 7)]
    texts += [
        f"{template} {random_text(10 + seed // 2, 50)} {seed}" for seed in range(100)
    ]
    rows = list(enumerate(texts + [original] * 40))
    result_df = find_near_duplicates(
        documents(spark, rows), threshold=0.85, chunk_size=25, leaf_size=8, task_size=30
    )
    assert collect_sorted(result_df, *RESULT_COLUMNS) == sort_rows(
        brute_force.near_dedup(rows, 85)
    )


def test_finds_sparse_matches_in_templated_documents_without_all_pairs_comparison(
    spark, monkeypatch
):
    tile_row_counts = []

    def spy_map_groups(tiles_df, *args):
        tile_row_counts.append(tiles_df.count())
        return map_groups(tiles_df, *args)

    monkeypatch.setattr(near_dedup, "map_groups", spy_map_groups)
    # The template has 100 shingles, so suffixes of 4 and 21 words just meet the threshold, while 4 and 22 just miss it.
    suffixes = [
        random_text(10 + seed, length)
        for seed, length in enumerate([4] + [21] * 5 + [22] * 400)
    ]
    suffixes += [f"{suffix} again" for suffix in suffixes[-3:]]
    rows = [
        (doc_id, f"{random_text(1, 104)} {suffix}")
        for doc_id, suffix in enumerate(suffixes)
    ]
    actual = collect_sorted(
        find_near_duplicates(documents(spark, rows), chunk_size=20), *RESULT_COLUMNS
    )

    assert actual == sort_rows(brute_force.near_dedup(rows, 80))
    assert [doc_id for doc_id, *_, is_kept in actual if not is_kept] == [
        1,
        2,
        3,
        4,
        5,
        406,
        407,
        408,
    ]
    pivot_pass_count, second_pass_count = tile_row_counts
    assert second_pass_count < 3 * pivot_pass_count


def test_higher_recall_requires_more_trees():
    assert (
        ChosenPathForest(10**6, 0.8, 0.9).trees
        < ChosenPathForest(10**6, 0.8, 0.999).trees
        < ChosenPathForest(10**10, 0.8, 0.999).trees
    )


def test_handles_edge_case_rows_and_colliding_columns(spark):
    docs = with_colliding_columns(documents(spark, edge_case_rows()))
    expected = brute_force.near_dedup(edge_case_rows(), 80)
    assert collect_sorted(find_near_duplicates(docs), *RESULT_COLUMNS) == sort_rows(
        expected
    )
    deduplicated_df = drop_near_duplicates(docs)
    retained_rows = {
        row
        for row, (*_, is_kept) in zip(edge_case_rows(), expected, strict=True)
        if is_kept
    }
    assert collect_sorted(deduplicated_df, "doc_id", "text") == sort_rows(retained_rows)
    assert_preserves_columns(deduplicated_df)


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_sorted(find_near_duplicates(documents(spark, [])), *RESULT_COLUMNS)
        == []
    )
