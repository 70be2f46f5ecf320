"""Tests for diffing two dataset releases using only their manifests. The documents are synthetic."""

from dataclasses import replace

import pytest

from tallywatt.llm.manifest import Manifest
from tests.support import make_df, get_physical_plan, collect_sorted, without_broadcasts

FIELDS = ("doc_id", "source", "text")

UNCHANGED_ROWS = [
    (1, "books", "a"),
    (2, "books", None),
    (3, None, ""),
    (4, "web", "b"),
    (5, "web", "twice"),
]
OLD_ROWS = [
    *UNCHANGED_ROWS,
    (5, "web", "twice"),
    (6, "web", None),
    (7, "web", "moves"),
    (8, "old", "c"),
]
NEW_ROWS = [
    *UNCHANGED_ROWS,
    (6, "web", ""),
    (7, "news", "moves"),
    (9, "news", "d"),
    (None, "web", "e"),
    (None, "web", "f"),
]


@pytest.fixture(scope="module")
def releases(spark, tmp_path_factory):
    paths = [str(tmp_path_factory.mktemp("release") / "manifest") for _ in range(2)]
    for path, rows in zip(paths, (OLD_ROWS, NEW_ROWS), strict=True):
        Manifest.build(
            make_df(spark, "doc_id long, source string, text string", rows),
            path,
            FIELDS,
        )
    return paths


@pytest.mark.parametrize("prunes", [True, False])
def test_diff_is_identical_with_and_without_pruning_unchanged_sources(
    spark, releases, prunes
):
    previous, current = (
        Manifest.load(spark if prunes else without_broadcasts(spark), path, FIELDS)
        for path in releases
    )

    changes_df = current.changes_since(previous)

    assert ("LeftAnti" in get_physical_plan(changes_df)) == prunes
    assert collect_sorted(changes_df) == [
        (None, 2, 0, "added"),
        (5, 0, 1, "removed"),
        (6, 1, 1, "altered"),
        (7, 1, 1, "altered"),
        (8, 0, 1, "removed"),
        (9, 1, 0, "added"),
    ]


def test_diff_of_identical_empty_and_incompatible_manifests(spark, releases):
    manifest = Manifest.load(spark, releases[0], FIELDS)

    assert manifest.changes_since(manifest).isEmpty()
    changes_df = replace(manifest, entries=manifest.entries.limit(0)).changes_since(
        manifest
    )
    assert collect_sorted(changes_df.groupBy("change").sum("rows_removed")) == [
        ("removed", len(OLD_ROWS))
    ]
    with pytest.raises(ValueError, match="fields"):
        manifest.changes_since(replace(manifest, fields=FIELDS[:2]))
