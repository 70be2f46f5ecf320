"""Tests for core-hours handling and for extending dispatches with slots."""

import pytest

from tallywatt.operators.dispatches import (
    extend_dispatches,
    flag_core_hours,
    snap_to_core_hours,
)
from tests.support import at, make_df, epoch_to_iso, epoch_to_datetime, collect_sorted


def period(start, end):
    return {"start_at": at(f"2025-01-04 {start}"), "end_at": at(f"2025-01-04 {end}")}


@pytest.mark.parametrize(
    ("kind", "convert"),
    [
        ("bigint", int),
        ("string", epoch_to_iso),
        ("timestamp", epoch_to_datetime),
        (
            "timestamp_ntz",
            lambda seconds: epoch_to_datetime(seconds).replace(tzinfo=None),
        ),
    ],
)
def test_flags_core_hours_for_each_time_column_type(spark, kind, convert):
    periods = [period("23:29:59", "23:30"), period("05:29:59", "05:30")]
    rows = [
        (dispatch_id, 1, *map(convert, bounds.values()))
        for dispatch_id, bounds in enumerate(periods)
    ]
    schema = f"dispatch_id int, account_id int, start_at {kind}, end_at {kind}"

    flagged_df = flag_core_hours(make_df(spark, schema, [*rows, (2, 1, None, None)]))

    assert collect_sorted(
        flagged_df, "dispatch_id", "start_at", "start_in_core", "end_in_core"
    ) == [
        (0, periods[0]["start_at"], False, True),
        (1, periods[1]["start_at"], True, False),
        (2, None, None, None),
    ]


def test_snapping_extends_each_bound_to_its_core_period(spark):
    dispatches_df = make_df(
        spark, "dispatches", [period("01:00", "02:00"), period("22:00", "23:45")]
    )
    assert collect_sorted(snap_to_core_hours(dispatches_df), "label") == [
        ("2025-01-03T23:30:00+00:00 ~> 2025-01-04T05:30:00+00:00",),
        ("2025-01-04T22:00:00+00:00 ~> 2025-01-05T05:30:00+00:00",),
    ]


def test_extension_uses_slot_after_gap_and_skips_overlapping_slot(spark):
    slots = [period("07:00", "07:30"), period("05:45", "09:00")]
    extended_df = extend_dispatches(
        make_df(spark, "dispatches", [period("05:00", "06:00") | {"slots": slots}])
    )
    assert collect_sorted(extended_df, "extended_end", "slots_taken") == [
        (at("2025-01-04 07:30"), 1)
    ]
