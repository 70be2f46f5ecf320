"""Tests for the bucketed archive, which shuffles readings on write so that queries do not have to."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import input_file_name, regexp_extract

from tallywatt.cli import main
from tallywatt.functions.clock import DAY
from tallywatt.jobs.archived import (
    archive_new_files,
    compute_archived_bills,
    price_archived_usage,
    repack_archive,
)
from tallywatt.plans import billing_sql, pricing
from tallywatt.sources.archive import DeliveryArchive
from tallywatt.sources.folder import DataDirectory
from tallywatt.sources.store import PRICE, REDUCED_RATES, TARIFF
from tests.support import (
    make_agreement,
    assert_matches_sql,
    at,
    make_price_book,
    make_df,
    get_physical_plan,
    rate,
    reading,
    crash_after_commits,
    read_table_rows,
    collect_sorted,
    without_broadcasts,
    write_parquet,
)

START = at("2025-01-01")
HOT_ACCOUNT_ID = 0
BUCKETS = 16


@pytest.fixture(scope="module")
def archive_path(spark, tmp_path_factory):
    """Archive 40 days of readings for 200 households and one hot account with 100 supplies.

    Every reading has two versions: 9 kWh, then a correction to 1 kWh.
    """
    supplies = [(account, "007") for account in range(1, 201)] + [
        (HOT_ACCOUNT_ID, str(point)) for point in range(100)
    ]
    archive = DeliveryArchive(spark, str(tmp_path_factory.mktemp("archive")))
    for seq, kwh in ((1, 9), (2, 1)):
        rows = [
            reading(START + day * DAY, kwh, seq, account_id=account, meter_point=point)
            for account, point in supplies
            for day in range(40)
        ]
        archive.add(make_df(spark, "meter_readings", rows), BUCKETS)
    return archive.path


def get_reading_exchanges(df):
    """Return the Exchange nodes between the archive scan and the root of the physical plan."""

    def find_exchanges(node):
        children = [node.children().apply(i) for i in range(node.children().size())]
        exchanges = (
            [node]
            if node.nodeName().endswith("Exchange")
            and "default.archive_" in node.toString()
            else []
        )
        return exchanges + [
            exchange for child in children for exchange in find_exchanges(child)
        ]

    return find_exchanges(df._jdf.queryExecution().executedPlan().executedPlan())


def test_deduplication_join_and_aggregation_reuse_bucketing(spark, archive_path):
    session = without_broadcasts(spark, beyond_bytes=10_000)
    archive = DeliveryArchive(session, archive_path)
    price_book = make_price_book(
        session,
        [make_agreement(account_id=account) for account in range(201)],
        [rate(20)],
    )

    usage_df = price_archived_usage(archive, price_book, with_meter=True)
    bills_df = compute_archived_bills(archive, price_book, "year", "UTC")

    assert "SortMergeJoin [account_id" in get_physical_plan(bills_df)
    assert get_reading_exchanges(usage_df) == []
    (totals_exchange,) = get_reading_exchanges(bills_df)
    assert "partial_collect_set(tariffs" in totals_exchange.child().simpleString(100)
    assert collect_sorted(bills_df, "account_id", "kwh_total") == [
        (HOT_ACCOUNT_ID, 4000),
        *((account, 40) for account in range(1, 201)),
    ]


def test_only_hot_account_is_split_across_buckets(spark, archive_path):
    bucket_col = regexp_extract(input_file_name(), r"_(\d+)\.c", 1).alias("bucket")
    bucketed_df = (
        DeliveryArchive(spark, archive_path).read().select("account_id", bucket_col)
    )

    buckets_per_account = dict(
        bucketed_df.distinct().groupBy("account_id").count().collect()
    )

    assert buckets_per_account.pop(HOT_ACCOUNT_ID) >= BUCKETS / 3 and set(
        buckets_per_account.values()
    ) == {1}
    assert (
        max(count for _, count in bucketed_df.groupBy("bucket").count().collect())
        < bucketed_df.count() / 6
    )


def test_archive_opens_without_catalog_entry_and_prunes_partitions(spark, archive_path):
    for table in spark.catalog.listTables("default", "archive_*"):
        spark.sql(f"DROP TABLE default.{table.name}")
    session = spark.newSession()
    session.conf.set("spark.sql.maxMetadataStringLength", "10000")

    df = DeliveryArchive(session, archive_path).read(during=(START, START + 2 * DAY))

    assert df.count() == 2 * 2 * 300
    assert "PartitionFilters: [isnotnull(part" in get_physical_plan(df)


def test_balance_matches_row_counts_in_bucket_files(
    spark, archive_path, awkward_tables
):
    archive = DeliveryArchive(spark, archive_path)
    bucket_col = (
        regexp_extract(input_file_name(), r"_(\d+)\.c", 1).cast("int").alias("bucket")
    )
    counts_by_bucket = defaultdict(Counter)
    for bucket_id, account in collect_sorted(
        archive.read().select(bucket_col, "account_id")
    ):
        counts_by_bucket[bucket_id][account] += 1

    assert collect_sorted(archive.balance()) == [
        (
            bucket_id,
            counts.total(),
            *counts.most_common(1)[0],
            counts.total() * BUCKETS / 24_000,
        )
        for bucket_id, counts in counts_by_bucket.items()
    ]
    total_deliveries = (
        pricing.archive_balance(spark, awkward_tables)
        .agg(F.sum("deliveries"))
        .first()[0]
    )
    assert total_deliveries == len(read_table_rows(awkward_tables, "meter_readings"))


def test_repack_splits_new_hot_account_and_preserves_bills_and_ledger(spark, tmp_path):
    source, target = (
        DeliveryArchive(spark, str(tmp_path / name)) for name in ("old", "new")
    )
    landing = DataDirectory(spark, str(tmp_path))
    price_book = make_price_book(
        spark, [make_agreement(account_id=HOT_ACCOUNT_ID)], [rate(20)]
    )
    household_rows = [
        reading(START, 1, account, account_id=account) for account in range(1, 801)
    ]
    hot_account_rows = [
        reading(
            START,
            kwh,
            1000 * kwh + point,
            account_id=HOT_ACCOUNT_ID,
            meter_point=str(point),
        )
        for point in range(400)
        for kwh in (1, 2)
    ]
    for i, rows in enumerate([household_rows, hot_account_rows + household_rows[:50]]):
        write_parquet(
            tmp_path / "meter_readings.parquet" / f"{i}.parquet", "meter_readings", rows
        )
        archive_new_files(source, landing, 8)
    load, account = max(collect_sorted(source.balance(), "load", "largest_account"))
    assert load > 4 and account == HOT_ACCOUNT_ID

    main(
        [
            "repack-archive",
            "--archive",
            source.path,
            "--into",
            target.path,
            "--buckets=8",
        ]
    )
    archive_new_files(target, landing)

    assert max(collect_sorted(target.balance(), "load"))[0] < load / 1.5
    assert (source.read().count(), target.read().count()) == (1650, 1600)
    before_df, after_df = (
        compute_archived_bills(archive, price_book, "day", "UTC")
        for archive in (source, target)
    )
    assert collect_sorted(before_df) == collect_sorted(after_df) and collect_sorted(
        after_df, "kwh_total"
    ) == [(800,)]
    with pytest.raises(ValueError, match="another folder"):
        repack_archive(source, DeliveryArchive(spark, f"{source.path}/"))


def test_skips_archived_files_and_does_not_double_bill_after_crash(
    spark, store, awkward_tables, tmp_path
):
    rows = read_table_rows(awkward_tables, "meter_readings")
    random.Random(3).shuffle(rows)
    archive = DeliveryArchive(spark, str(tmp_path / "archive"))
    landing = DataDirectory(spark, str(tmp_path))
    for spec, name in (
        (TARIFF, "agreements"),
        (PRICE, "unit_rates"),
        (REDUCED_RATES, "reduced_rates"),
    ):
        store[spec].replace(DataDirectory(spark, awkward_tables).read(name))

    write_parquet(
        tmp_path / "meter_readings.parquet" / "1.parquet", "meter_readings", rows[100:]
    )
    main(["archive", "--archive", archive.path, "--input", landing.path, "--buckets=3"])
    write_parquet(
        tmp_path / "meter_readings.parquet" / "2.parquet", "meter_readings", rows[:100]
    )
    with crash_after_commits(0):
        archive_new_files(archive, landing)
    archive_new_files(archive, landing)
    archive_new_files(archive, landing)

    assert archive.read().count() == len(rows) + 100
    output_args = ["--format=parquet", "--out", str(tmp_path / "bills")]
    main(
        [
            "bill-archive",
            "--archive",
            archive.path,
            "--store",
            store.path,
            "--grain=week",
            *output_args,
        ]
    )
    assert_matches_sql(
        spark.read.parquet(output_args[-1]), billing_sql.BILLING_WEEK, awkward_tables
    )
