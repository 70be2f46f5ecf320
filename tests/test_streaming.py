"""Tests that streaming queries produce the same tables regardless of batch boundaries, crashes and restarts."""

import random
from functools import partial
from unittest import mock

import pytest
from pyspark.sql import DataFrameWriter

from tallywatt.cli import main
from tallywatt.functions.clock import DAY, HOUR
from tallywatt.functions.periods import Period
from tallywatt.plans import feeds_sql, pricing_sql, readings_sql, streams_sql
from tallywatt.plans.inputs import AS_OF, load_price_book
from tallywatt.schemas import LINEAGE_COLUMNS
from tallywatt.sources.folder import DataDirectory
from tallywatt.sources.store import (
    PRICE,
    REJECTED_READINGS,
    TARIFF,
    UNPRICED_READINGS,
    UNREADABLE_DOCUMENTS,
    USAGE,
)
from tallywatt.streaming import readings, responses, samples
from tests.support import (
    make_agreement,
    assert_matches_sql,
    at,
    document,
    make_df,
    rate,
    reading,
    sample,
    crash_after_commits,
    read_table_rows,
    collect_sorted,
    write_json,
    write_parquet,
)

PARTITION_BOUNDARY = at("2025-01-09")


@pytest.fixture
def feed(spark, store, tmp_path):
    """Write rows to a new source file, then run the stream from its checkpoint until all input is processed."""

    def ingest(start_stream, source, rows):
        file_format = "json" if "body" in rows[0] else "parquet"
        source_dir = tmp_path / f"{source}.{file_format}"
        path = source_dir / f"{len(list(source_dir.glob('*')))}.{file_format}"
        if file_format == "json":
            write_json(path, rows)
        else:
            write_parquet(path, source, rows)
        start_stream(
            DataDirectory(spark, str(tmp_path), file_format).stream(source), store
        ).awaitTermination()

    return ingest


@pytest.fixture
def feed_roughly(feed, awkward_tables):
    """Ingest a whole table in random order as overlapping batches, simulating a crash during the second batch."""

    def ingest_with_crash(start_stream, source, commits_before_stop=1):
        rows = read_table_rows(awkward_tables, source)
        random.Random(7).shuffle(rows)
        batch_size = len(rows) // 3
        feed(start_stream, source, rows[:batch_size])
        with crash_after_commits(commits_before_stop):
            feed(start_stream, source, rows[batch_size : 2 * batch_size])
        feed(start_stream, source, rows[2 * batch_size :] + rows[: batch_size // 2])

    return ingest_with_crash


def test_usage_stream_matches_sql(spark, store, feed_roughly, awkward_tables):
    book = load_price_book(spark, awkward_tables)
    feed_roughly(
        partial(
            readings.maintain_usage, current_book=lambda: book, clock=lambda: AS_OF
        ),
        "meter_readings",
        2,
    )

    usage_df = store[USAGE].read().drop("doc_id", "arrived_at")
    assert_matches_sql(usage_df, streams_sql.STREAM_USAGE_IMPORT, awkward_tables)
    rejected_df = store[REJECTED_READINGS].read()
    unpriced_df = store[UNPRICED_READINGS].read()
    assert_matches_sql(
        rejected_df.drop("received_at"), readings_sql.REJECTED_READINGS, awkward_tables
    )
    assert_matches_sql(
        unpriced_df.drop(*LINEAGE_COLUMNS),
        pricing_sql.UNPRICED_READINGS,
        awkward_tables,
    )


def test_daily_bills_stream_matches_sql(spark, store, feed_roughly, awkward_tables):
    book = load_price_book(spark, awkward_tables)
    feed_roughly(
        partial(readings.maintain_daily_bills, current_book=lambda: book),
        "meter_readings",
    )
    assert_matches_sql(
        store[readings.SETTLED_DAILY_BILLS].read(),
        streams_sql.STREAM_DAILY_BILLS,
        awkward_tables,
    )


def test_settlement_differences_stream_matches_sql(store, feed_roughly, awkward_tables):
    feed_roughly(readings.maintain_settlement_differences, "meter_readings")
    differences_df = store[readings.SETTLEMENT_DIFFERENCES].read()
    assert_matches_sql(
        differences_df, streams_sql.STREAM_SETTLEMENT_DIFFERENCES, awkward_tables
    )


def test_half_hour_sums_stream_matches_sql(store, feed_roughly, awkward_tables):
    feed_roughly(samples.maintain_sums, "energy_samples")
    assert_matches_sql(
        store[samples.HALF_HOUR_SUMS].read(),
        streams_sql.STREAM_RESAMPLE,
        awkward_tables,
    )


@pytest.mark.parametrize("commits_before_stop", [0, 1])
def test_reporting_spells_stream_matches_sql(
    store, feed_roughly, awkward_tables, commits_before_stop
):
    feed_roughly(
        samples.maintain_reporting_spells, "energy_samples", commits_before_stop
    )
    assert_matches_sql(
        store[samples.REPORTING_SPELLS].read(),
        streams_sql.STREAM_REPORTING_SPELLS,
        awkward_tables,
    )


def test_consumption_pages_stream_matches_sql(store, feed_roughly, awkward_tables):
    feed_roughly(responses.maintain_landed_readings, "consumption_pages")

    landed_df = store[responses.LANDED_READINGS].read().drop("entry_no")
    assert_matches_sql(landed_df, streams_sql.STREAM_CONSUMPTION_PAGES, awkward_tables)
    quarantine_sql = f"SELECT doc_id, reason FROM ({feeds_sql.FEED_QUARANTINE}) WHERE source = 'consumption_pages'"
    assert_matches_sql(
        store[UNREADABLE_DOCUMENTS].read().select("doc_id", "reason"),
        quarantine_sql,
        awkward_tables,
    )


def test_current_readings_stream_hides_uncommitted_writes_and_matches_sql(
    store, feed, awkward_tables
):
    ingest = partial(feed, responses.maintain_current_readings, "fast_feed_docs")
    rows = read_table_rows(awkward_tables, "fast_feed_docs")
    random.Random(7).shuffle(rows)
    batch_size = len(rows) // 3
    original_save = DataFrameWriter.save

    def save_and_crash(*args, **kwargs):
        original_save(*args, **kwargs)
        raise InterruptedError("stopped on purpose")

    ingest(rows[:batch_size])
    rows_before_crash = collect_sorted(responses.read_current_readings(store))
    with mock.patch.object(DataFrameWriter, "save", save_and_crash), pytest.raises(
        Exception, match="on purpose"
    ):
        ingest(rows[batch_size : 2 * batch_size])
    assert collect_sorted(responses.read_current_readings(store)) == rows_before_crash
    ingest(rows[2 * batch_size :] + rows[: batch_size // 2])
    main(["live", "--store", store.path, "--publish"])

    assert_matches_sql(
        responses.read_current_readings(store),
        streams_sql.STREAM_LATEST_READING,
        awkward_tables,
    )
    assert_matches_sql(
        store[responses.CURRENT_READINGS].read(),
        streams_sql.STREAM_LATEST_READING,
        awkward_tables,
    )


def test_a_batch_for_one_supply_writes_only_that_supply(store, feed):
    def make_live_document(doc_id, account_id, read_at, watts):
        supply = {"account_id": account_id, "fuel": "electricity", "meter_point": "007"}
        return document(
            doc_id, {"data": [[read_at, watts]]}, endpoint="current", **supply
        )

    ingest = partial(feed, responses.maintain_current_readings, "fast_feed_docs")
    assert responses.read_current_readings(store).isEmpty()
    ingest([make_live_document(i, i, 100, 1) for i in range(50)])
    ingest([make_live_document(50, 7, 200, 2)])
    ingest([make_live_document(51, 7, 150, 3)])

    assert collect_sorted(responses.read_current_readings(store, after_batch=0)) == [
        (7, "electricity", "007", 200, 2, 50)
    ]
    assert responses.read_current_readings(store, after_batch=2).isEmpty()
    assert collect_sorted(responses.read_current_readings(store), "reading") == [
        (1,)
    ] * 49 + [(2,)]
    assert not store[responses.CURRENT_READINGS].exists()


def test_corrected_reading_deletes_settlement_difference(store, feed):
    ingest = partial(feed, readings.maintain_settlement_differences, "meter_readings")
    differences_table = store[readings.SETTLEMENT_DIFFERENCES]

    ingest(
        [
            reading(PARTITION_BOUNDARY, 1, seq=1, meter="fast-feed"),
            reading(PARTITION_BOUNDARY, 3, seq=2),
        ]
    )
    assert collect_sorted(differences_table.read(), "difference_kwh") == [(2,)]
    ingest([reading(PARTITION_BOUNDARY, 1, seq=3)])
    assert differences_table.read().isEmpty()


def test_late_sample_merges_two_reporting_spells_across_partitions(store, feed):
    ingest = partial(feed, samples.maintain_reporting_spells, "energy_samples")
    spells_table = store[samples.REPORTING_SPELLS]

    ingest([sample(1, PARTITION_BOUNDARY - 900), sample(2, PARTITION_BOUNDARY + 900)])
    assert len(spells_table.snapshot().folders) == 2
    ingest([sample(3, PARTITION_BOUNDARY, None)])
    merged_rows = collect_sorted(
        spells_table.read(), "first_at", "last_at", "samples", "kwh"
    )
    assert merged_rows == [(PARTITION_BOUNDARY - 900, PARTITION_BOUNDARY + 900, 3, 2)]


def test_polling_stream_processes_files_as_they_arrive(spark, store, tmp_path):
    def write_sample_file(sample_id):
        write_parquet(
            tmp_path / "draft.parquet",
            "energy_samples",
            [sample(sample_id, PARTITION_BOUNDARY)],
        )
        (tmp_path / "draft.parquet").rename(
            tmp_path / "energy_samples.parquet" / f"{sample_id}.parquet"
        )

    (tmp_path / "energy_samples.parquet").mkdir()
    query = samples.maintain_sums(
        DataDirectory(spark, str(tmp_path)).stream("energy_samples"), store, "1 second"
    )
    try:
        for i in (1, 2):
            write_sample_file(i)
            # Wait twice: the first call can return after a poll that started before the file arrived.
            query.processAllAvailable()
            query.processAllAvailable()
            assert collect_sorted(store[samples.HALF_HOUR_SUMS].read(), "samples") == [
                (i,)
            ]
    finally:
        query.stop()


def test_each_batch_uses_prices_current_at_processing_time(spark, store, tmp_path):
    store[TARIFF].upsert(make_df(spark, "agreements", [make_agreement()]))
    for i, pence in enumerate([20, 40]):
        store[PRICE].upsert(make_df(spark, "unit_rates", [rate(pence)]))
        batch_rows = [reading(PARTITION_BOUNDARY + i * DAY, seq=i)]
        write_parquet(
            tmp_path / "meter_readings.parquet" / f"{i}.parquet",
            "meter_readings",
            batch_rows,
        )
        main(["stream", "usage", "--store", store.path, "--input", str(tmp_path)])
    assert collect_sorted(store[USAGE].read(), "ingest_seq", "rate_exc_vat") == [
        (0, 20),
        (1, 40),
    ]


def test_sums_support_any_period_that_evenly_divides_a_day(store, tmp_path):
    rows = [sample(i, PARTITION_BOUNDARY + 300 * i) for i in range(4)]
    write_parquet(
        tmp_path / "energy_samples.parquet" / "first.parquet", "energy_samples", rows
    )
    main(
        [
            "stream",
            "sums",
            "--period=PT15M",
            "--store",
            store.path,
            "--input",
            str(tmp_path),
        ]
    )

    sums_df = store[samples.get_sums_table_spec(Period("PT15M"))].read()
    assert collect_sorted(sums_df, "interval_end", "samples") == [
        (PARTITION_BOUNDARY + 900, 3),
        (PARTITION_BOUNDARY + 1800, 1),
    ]
    with pytest.raises(ValueError, match="divide the day"):
        samples.get_sums_table_spec(Period("P1W"))


def test_sums_are_emitted_after_watermark_passes_window_end(spark, feed, tmp_path):
    def append_to_files(stream_df, _):
        writer = samples.aggregate_with_watermark(stream_df, "1 hour").writeStream
        return writer.trigger(availableNow=True).start(
            str(tmp_path / "sums"), checkpointLocation=str(tmp_path / "state")
        )

    feed(
        append_to_files,
        "energy_samples",
        [sample(1, PARTITION_BOUNDARY), sample(2, PARTITION_BOUNDARY + 300)],
    )
    feed(
        append_to_files,
        "energy_samples",
        [sample(1, PARTITION_BOUNDARY), sample(3, PARTITION_BOUNDARY + 2 * HOUR)],
    )

    emitted_df = spark.read.parquet(str(tmp_path / "sums"))
    assert collect_sorted(emitted_df, "interval_start", "consumption", "samples") == [
        (PARTITION_BOUNDARY, 2, 2)
    ]
