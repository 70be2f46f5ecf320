"""Tests for upserts into stored tables."""

from dataclasses import replace
from functools import partial
from pathlib import Path
from unittest import mock

import pytest

from tallywatt.functions.clock import DAY
from tallywatt.sources.catalog import CatalogEntry
from tallywatt.sources.files import FileSystemClient
from tallywatt.sources.store import TableStore
from tallywatt.sources.table import TableSpec
from tests.support import (
    make_df,
    crash_after_commits,
    collect_sorted,
    without_broadcasts,
)

NOTES = TableSpec(
    "notes", "instant bigint, version int, note string", ("instant",), time="instant"
)
WEEK = 7 * DAY
INITIAL_ROWS = [(0, 2, "a"), (1, 2, "b"), (WEEK, 2, "c")]


@pytest.fixture
def notes(spark):
    return lambda *rows: make_df(spark, NOTES.schema, rows)


@pytest.fixture
def table(store, notes):
    store[NOTES].upsert(notes(*INITIAL_ROWS))
    return store[NOTES]


def test_unwritten_table_reads_as_empty_with_declared_schema(store):
    assert not store[NOTES].exists()
    assert (store[NOTES].read().count(), dict(store[NOTES].read().dtypes)) == (
        0,
        NOTES.columns(),
    )


def test_upsert_replaces_whole_rows_and_preserves_other_partitions(store, table, notes):
    original_df = table.read()

    result = table.upsert(notes((1, 1, None), (2 * WEEK, 1, "d")))

    assert collect_sorted(table.read()) == [
        (0, 2, "a"),
        (1, 1, None),
        (WEEK, 2, "c"),
        (2 * WEEK, 1, "d"),
    ]
    assert result.partitions == {0, 14}
    assert table.superseded_folders() == [
        f"{store.path}/notes/{result.before.folders[0]}"
    ]
    assert collect_sorted(original_df) == INITIAL_ROWS


def test_only_a_newer_version_replaces_the_stored_one(table, notes):
    table.upsert(
        notes((0, 1, "older"), (1, 3, "newer"), (WEEK, 2, "replayed")),
        newest_by=["version"],
    )
    assert collect_sorted(table.read(), "note") == [("a",), ("c",), ("newer",)]


def test_deleting_last_row_drops_partition(table, notes):
    table.upsert(
        notes((0, 3, "kept")), removing=notes(INITIAL_ROWS[0], INITIAL_ROWS[2])
    )
    assert collect_sorted(table.read()) == [(0, 3, "kept"), (1, 2, "b")]
    assert list(table.snapshot().folders) == [0]


def test_an_empty_batch_writes_nothing(table, notes):
    assert table.upsert(notes()).after.version == 1


def test_upsert_rewrites_only_changed_partitions(table, notes):
    assert (
        table.upsert(
            notes(*INITIAL_ROWS), removing=notes((2, 1, "absent"))
        ).after.version
        == 1
    )
    result = table.upsert(notes(INITIAL_ROWS[0], (WEEK, 2, None)))
    assert (result.partitions, result.after.changed_since(result.before)) == (
        {0, 7},
        {7},
    )


@pytest.mark.parametrize("broadcast_bytes", [2**20, 0])
def test_time_series_upsert_matches_plain_upsert_with_null_or_duplicate_keys(
    spark, tmp_path, broadcast_bytes
):
    session = without_broadcasts(spark, broadcast_bytes)
    plain_spec = TableSpec(
        "plain",
        "sensor string, instant bigint, version int",
        ("sensor", "instant"),
        time="instant",
    )
    # Maps each key to (stored versions, incoming versions).
    versions = {
        ("a", 0): ([2], [3]),
        ("a", 1): ([2], [1]),
        ("a", 2): ([2], []),
        ("a", 3): ([], [1, 1]),
        ("a", 4): ([2, 2], [3]),
        ("a", 5): ([1, 3], [2]),
        ("a", 6): ([3, 3], [1, 2]),
        ("a", 7): ([2], [1, 3, 4]),
        ("a", 8): ([None], [None]),
        ("a", None): ([2], [3]),
        (None, 0): ([2], [3]),
        ("b", 0): ([2], []),
        ("c", 0): ([], [1]),
        ("a", DAY): ([2], [2]),
        ("b", DAY): ([2], []),
        ("a", 2 * DAY): ([2, 2], []),
        ("a", WEEK): ([], [1]),
    }
    stored, batch = (
        [(*key, version) for key, sides in versions.items() for version in sides[side]]
        for side in (0, 1)
    )
    deletes = [
        ("a", 1, 0),
        (None, 0, 0),
        ("a", 2 * DAY, 0),
        ("a", 2 * DAY, 0),
        ("a", 3 * DAY, 0),
        ("a", DAY + 1, 0),
    ]
    stored, batch, deletes = (
        make_df(session, plain_spec.schema, rows) for rows in (stored, batch, deletes)
    )

    def run_upsert(spec):
        table = TableStore(session, str(tmp_path))[spec]
        table.replace(stored)
        result = table.upsert(batch, newest_by=["version"], removing=deletes)
        return collect_sorted(table.read()), result.after.changed_since(result.before)

    rows, changed_partitions = run_upsert(
        replace(plain_spec, name="series", series=("sensor",))
    )
    assert (rows, changed_partitions) == run_upsert(
        plain_spec
    ) and changed_partitions == {0, 2, 7}


def test_registered_table_changes_are_visible_in_other_sessions_after_crash_and_retry(
    spark, tmp_path, notes
):
    table = TableStore(spark, str(tmp_path / "Pat's store"))[NOTES]
    other_session = spark.newSession()
    name = table.register()
    assert other_session.table(name).isEmpty()

    table.upsert(notes(*INITIAL_ROWS))
    assert collect_sorted(other_session.table(name).drop("part")) == INITIAL_ROWS
    run_upsert = partial(
        table.upsert,
        notes((1, 3, "new"), (DAY, 1, "d")),
        removing=notes(INITIAL_ROWS[2]),
    )
    with mock.patch.object(
        CatalogEntry, "update", side_effect=InterruptedError
    ), pytest.raises(InterruptedError):
        run_upsert()
    run_upsert()
    assert collect_sorted(other_session.table(name).drop("part")) == [
        INITIAL_ROWS[0],
        (1, 3, "new"),
        (DAY, 1, "d"),
    ]
    assert collect_sorted(table.read(snapshot=table.snapshot(1))) == INITIAL_ROWS


def test_crash_before_commit_preserves_data_and_retry_succeeds(table, notes):
    with crash_after_commits(0):
        table.upsert(notes((0, 3, "new")))
    assert collect_sorted(table.read()) == INITIAL_ROWS

    table.upsert(notes((0, 3, "new")))
    assert collect_sorted(table.read()) == [(0, 3, "new"), *INITIAL_ROWS[1:]]


def test_replace_rejects_rows_outside_target_partitions(table, notes):
    with pytest.raises(ValueError, match="aren't being replaced"):
        table.replace(notes((WEEK + 1, 1, "stray")), partitions=[0])
    assert collect_sorted(table.read()) == INITIAL_ROWS


def test_a_table_keeps_the_partition_width_it_was_created_with(spark, store, notes):
    TableStore(spark, store.path, partition_days=7)[NOTES].upsert(notes(*INITIAL_ROWS))
    assert store[NOTES].upsert(notes((WEEK, 3, "new"))).partitions == {1}
    assert store[NOTES].read().count() == 3


def test_snapshot_finds_latest_version_and_commits_cannot_be_overwritten(
    spark, store, table
):
    commit_log = FileSystemClient(spark, f"{store.path}/notes/commits")
    first_commit = Path(commit_log.location("0000000001.json")).read_text()
    for version in range(2, 12):
        commit_log.publish_text(
            f"{version:010d}.json",
            first_commit.replace('"version": 1', f'"version": {version}'),
        )
        assert table.snapshot().version == version
    with pytest.raises(FileExistsError):
        commit_log.publish_text("0000000001.json", "{}")
