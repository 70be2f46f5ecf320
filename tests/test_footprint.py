"""Tests for job shuffle volume, disk usage and task sizing. All test data is synthetic."""

import pytest
from tallywatt.jobs.retirement import retire_overtaken
from tallywatt.operators.placement import TASK_ROWS_SETTING
from tallywatt.operators.readings import get_latest_readings
from tallywatt.plans import models, pricing
from tallywatt.plans.billing import export_itemised_bills
from tallywatt.plans.inputs import load_price_book, read
from tallywatt.plans.readings import usage_by_period
from tallywatt.sources.store import USAGE, TableStore
from tallywatt.sources.table import TableSpec
from tallywatt.streaming.readings import import_readings
from tests.support import (
    make_agreement,
    at,
    capture_checkpointed_columns,
    document,
    epoch_to_iso,
    capture_job_ids,
    rate,
    reading,
    capture_shuffle_row_counts,
    sample,
    collect_sorted,
    without_broadcasts,
    write_tables,
)

START = at("2025-03-06T00:00")
ACCOUNTS, HALF_HOURS = 10, 4 * 48
NUM_READINGS = ACCOUNTS * HALF_HOURS
END = START + HALF_HOURS * 1800


def write_history(data_dir, *extra_readings, **tables):
    readings = [
        reading(START + i % HALF_HOURS * 1800, seq=i, account_id=i // HALF_HOURS)
        for i in range(NUM_READINGS)
    ]
    prices = {
        "agreements": [
            make_agreement(account_id=account) for account in range(ACCOUNTS)
        ],
        "unit_rates": [rate(20)],
    }
    return write_tables(
        data_dir, meter_readings=[*readings, *extra_readings], **prices | tables
    )


@pytest.fixture(scope="module")
def history(tmp_path_factory):
    return write_history(tmp_path_factory.mktemp("history"))


@pytest.mark.parametrize(
    ("broadcast_bytes", "most_shuffled"),
    [(2**20, 2000), (4000, 2000), (100, 40000), (0, 40000)],
)
def test_upsert_is_correct_and_limits_shuffle_at_each_broadcast_threshold(
    spark, tmp_path, broadcast_bytes, most_shuffled
):
    session = without_broadcasts(spark, broadcast_bytes)
    table = TableStore(session, str(tmp_path))[
        TableSpec("notes", "instant bigint, note string", ("instant",), "instant")
    ]

    def make_notes_df(note, *bounds):
        return session.range(*bounds).selectExpr("id AS instant", f"'{note}' AS note")

    table.replace(make_notes_df("old", 10000))
    with capture_shuffle_row_counts(spark) as shuffle_counts:
        table.upsert(
            make_notes_df("new", 9900, 10050), removing=make_notes_df("old", 20)
        )

    assert collect_sorted(table.read()) == [
        (instant, "old" if instant < 9900 else "new") for instant in range(20, 10050)
    ]
    assert sum(shuffle_counts) < most_shuffled


def make_consumption_page(kwh_by_start):
    results = [
        {
            "interval_start": epoch_to_iso(start),
            "interval_end": epoch_to_iso(start + 1800),
            "consumption": kwh,
        }
        for start, kwh in kwh_by_start.items()
    ]
    return document(
        1,
        {"results": results},
        account_id=1,
        fuel="electricity",
        meter_point="007",
        meter="M1",
        page=1,
    )


def test_reconciliation_does_not_shuffle_individual_settled_readings(spark, tmp_path):
    data_dir = write_history(
        tmp_path, reading(END, seq=NUM_READINGS, meter="fast-feed")
    )
    with capture_shuffle_row_counts(spark) as shuffle_counts:
        usage_df = pricing.reconcile_usage(spark, data_dir)

    assert collect_sorted(usage_df.groupBy("feed").count()) == [
        ("provisional", 1),
        ("settled", NUM_READINGS),
    ]
    assert sum(shuffle_counts) < NUM_READINGS / 2


def test_retirement_shuffles_only_settled_readings_near_provisional_ones(
    spark, store, tmp_path
):
    extra_readings = [
        reading(START + 900, seq=NUM_READINGS, meter="fast-feed"),
        reading(END, seq=NUM_READINGS + 1, length=2 * 86400),
        reading(END + 86400, seq=NUM_READINGS + 2, meter="fast-feed"),
    ]
    data_dir = write_history(tmp_path / "tables", *extra_readings)
    import_readings(
        store,
        read(spark, data_dir, "meter_readings"),
        load_price_book(spark, data_dir),
        END,
    )
    with capture_shuffle_row_counts(spark) as shuffle_counts:
        retirement_df = retire_overtaken(store)

    assert (
        collect_sorted(retirement_df, "covered_seconds", "retired")
        == [(1800, True)] * 2
    )
    assert sum(shuffle_counts) < NUM_READINGS / 2


def test_import_batch_is_shuffled_once_and_not_checkpointed(spark, history, store):
    with capture_shuffle_row_counts(
        spark
    ) as shuffle_counts, capture_checkpointed_columns(spark) as checkpointed_columns:
        import_readings(
            store,
            read(spark, history, "meter_readings"),
            load_price_book(spark, history),
            END,
        )

    assert store[USAGE].read().count() == NUM_READINGS
    assert (
        shuffle_counts.count(NUM_READINGS) == 1
        and "settled_kwh" not in checkpointed_columns
    )


def measure_max_stage_tasks(spark, job, rows_per_task=100):
    """Run a job with a small rows-per-task target. Return its rows and the maximum task count across its stages."""
    session = spark.newSession()
    tracker = spark.sparkContext.statusTracker()
    session.conf.set(TASK_ROWS_SETTING, str(rows_per_task))
    with capture_job_ids(spark) as job_ids:
        rows = job(session).collect()
    stages = (
        tracker.getStageInfo(stage)
        for job_id in job_ids
        for stage in tracker.getJobInfo(job_id).stageIds
    )
    return rows, max(stage.numTasks for stage in stages if stage)


def test_estimation_task_count_scales_with_reading_count(spark, history):
    estimates, num_tasks = measure_max_stage_tasks(
        spark, lambda session: models.estimate_missing_readings(session, history)
    )
    assert {row.estimated_kwh for row in estimates} == {
        1.0
    } and num_tasks >= NUM_READINGS / 100


def test_forecast_task_count_scales_with_reading_count(spark, history):
    forecast, num_tasks = measure_max_stage_tasks(
        spark, lambda session: models.forecast_next_day(session, history)
    )
    assert [row.predicted_kwh for row in forecast] == [
        1.0
    ] * 48 * ACCOUNTS and num_tasks >= NUM_READINGS / 100


def test_versions_are_counted_and_deduplicated_in_one_shuffle(spark, history):
    with capture_shuffle_row_counts(spark) as shuffle_counts:
        versions = collect_sorted(
            get_latest_readings(read(spark, history, "meter_readings")),
            "meter",
            "versions",
        )
    assert (
        versions == [("M1", 1)] * NUM_READINGS
        and shuffle_counts.count(NUM_READINGS) == 1
    )


def test_bill_lines_of_unskewed_accounts_are_numbered_in_one_shuffle(spark, history):
    with capture_shuffle_row_counts(spark) as shuffle_counts:
        line_numbers = collect_sorted(
            export_itemised_bills(spark, history), "account_id", "line_no"
        )
    assert line_numbers == [
        (account, line + 1) for account in range(ACCOUNTS) for line in range(HALF_HOURS)
    ]
    assert shuffle_counts.count(NUM_READINGS) == 1


def test_aggregation_task_count_scales_with_sample_count(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        energy_samples=[sample(i, START + 30 * i) for i in range(NUM_READINGS)],
    )
    totals, num_tasks = measure_max_stage_tasks(
        spark, lambda session: usage_by_period(session, data_dir)
    )
    assert [row.samples for row in totals if row.period == "P1D"] == [
        NUM_READINGS
    ] and num_tasks >= NUM_READINGS / 100
