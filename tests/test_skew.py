"""Tests for skew handling: hot accounts are detected with one sketch of the raw keys and salted by their row share."""

import math
import re
from collections import Counter
from unittest import mock

import pytest
from pyspark.sql.functions import col, spark_partition_id

from tallywatt.functions.clock import DAY, HALF_HOUR
from tallywatt.operators import skew
from tallywatt.operators.blocks import deduplicate_intervals
from tallywatt.operators.readings import (
    get_latest_provisional,
    get_latest_settled,
    filter_valid_readings,
)
from tallywatt.operators.tariffs import assign_tariff
from tallywatt.plans import billing, billing_sql, pricing, pricing_sql
from tallywatt.plans.inputs import AS_OF, deliveries, load_price_book
from tallywatt.schemas import INTERVAL_COLUMNS, SUPPLY_KEY
from tallywatt.sources.folder import DataDirectory
from tests.support import (
    assert_matches_sql,
    make_df,
    get_physical_plan,
    query,
    reading,
    collect_sorted,
    without_broadcasts,
)


def make_skewed_portfolio(spark):
    """Build a DataFrame where account 0 has a third of the rows, account 1 a tenth, and 68,000 others one each."""
    account_expr = "CASE WHEN id % 30 < 10 THEN 0 WHEN id % 30 < 13 THEN 1 ELSE id END AS account_id"
    return spark.range(120_000, numPartitions=70).selectExpr("id", account_expr)


def test_salt_count_scales_with_row_share_and_limits_buckets_to_about_half_a_partition(
    spark,
):
    df = make_skewed_portfolio(spark)
    salting = skew.SketchedSalting(df, partitions=32)

    buckets = collect_sorted(
        df.groupBy("account_id", salting.salt("id")).count().where("count > 1")
    )

    assert Counter(account_id for account_id, *_ in buckets) == {0: 22, 1: 7}
    assert max(count for *_, count in buckets) < 1.1 * 120_000 / 64
    accounts_df = spark.range(3).select(col("id").cast("int").alias("account_id"))
    replicated_df = accounts_df.select("account_id", salting.every_salt())
    assert collect_sorted(replicated_df) == [bucket[:2] for bucket in buckets] + [
        (2, 0)
    ]


def test_find_hot_keys_returns_exact_counts_and_no_rows_for_uniform_or_empty_input(
    spark,
):
    assert collect_sorted(
        skew.find_hot_keys(make_skewed_portfolio(spark), ["account_id"], 10)
    ) == [(0, 40_000, 4)]
    for df in (spark.range(5000), spark.range(0)):
        assert skew.find_hot_keys(df, ["id"], 10).isEmpty()


@pytest.mark.parametrize(
    ("ready_made", "sql"),
    [
        (billing.billing_day, billing_sql.BILLING_DAY),
        (pricing.price_provisional_readings, pricing_sql.PRICE_PROVISIONAL_READINGS),
        (pricing.electricity_price_at, pricing_sql.ELECTRICITY_PRICE_AT),
        (pricing.gas_price_at, pricing_sql.GAS_PRICE_AT),
        (pricing.backfill_window, pricing_sql.BACKFILL_WINDOW),
        (pricing.unpriced_readings, pricing_sql.UNPRICED_READINGS),
    ],
    ids=["bills", "provisional", "electricity", "gas", "window", "unpriced"],
)
def test_query_without_broadcasts_computes_one_sketch_over_a_raw_scan(
    spark, awkward_tables, ready_made, sql
):
    with mock.patch.object(
        skew, "frequent_keys", wraps=skew.frequent_keys
    ) as sketch_spy:
        assert_matches_sql(
            ready_made(without_broadcasts(spark), awkward_tables), sql, awkward_tables
        )

    (((sketched_df, keys, _), _),) = sketch_spy.call_args_list
    plan = get_physical_plan(sketched_df.select(*keys))
    assert "Exchange" not in plan and re.search(
        "ReadSchema: struct<account_id:bigint(,fuel:string)?>", plan
    )


def test_reading_versions_are_shuffled_once_and_largest_account_is_partitioned_by_row_share(
    spark, medium_tables
):
    shares_sql = "SELECT account_id, count(*) / sum(count(*)) OVER () FROM meter_readings GROUP BY 1 ORDER BY 2 DESC"
    (hot_account, share), session = query(medium_tables, shares_sql)[
        0
    ], without_broadcasts(spark)
    session.conf.set("spark.sql.shuffle.partitions", "61")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    readings_df = DataDirectory(session, medium_tables).read("meter_readings")
    agreements_df = (
        DataDirectory(session, medium_tables)
        .read("agreements")
        .where(col("account_id") == hot_account)
    )

    joined_df = assign_tariff(
        get_latest_settled(readings_df),
        agreements_df,
        skew.SketchedSalting(readings_df),
    )

    assert (
        len(
            re.findall(
                r"Exchange hashpartitioning\(account_id\S+ fuel\S+ meter_point",
                get_physical_plan(joined_df),
            )
        )
        == 1
    )
    columns = (
        joined_df.select("account_id", "fuel", spark_partition_id())
        .toArrow()
        .to_pydict()
        .values()
    )
    partitions = Counter(
        part_id
        for *key, part_id in zip(*columns, strict=True)
        if key == [hot_account, "electricity"]
    )
    # Some salts hash to the same partition.
    assert 0.7 * 122 * share <= len(partitions) <= math.ceil(122 * share)


def count_agreement_join_shuffle_rows(usage):
    """Run the query and return the records written by each shuffle of readings on account, fuel and salt."""
    execution = usage._jdf.queryExecution()
    execution.toRdd().count()

    def collect_shuffle_counts(node):
        children = [node.children().apply(i) for i in range(node.children().size())]
        is_salted = re.match(
            r"Exchange hashpartitioning\(account_id\S+ fuel\S+ (fact_)?salt",
            node.simpleString(9),
        )
        node_counts = (
            [node.metrics().apply("shuffleRecordsWritten").value()] if is_salted else []
        )
        return node_counts + [
            count for child in children for count in collect_shuffle_counts(child)
        ]

    return collect_shuffle_counts(execution.executedPlan())


@pytest.mark.parametrize("with_meter", [False, True])
def test_readings_are_shuffled_in_blocks_when_agreements_are_not_broadcast(
    spark, small_tables, with_meter
):
    session = without_broadcasts(spark)
    session.conf.set("spark.sql.adaptive.enabled", "false")
    price_book = load_price_book(session, small_tables)
    readings_df = deliveries(session, small_tables)

    by_block_df = price_book.price_latest(readings_df, with_meter)
    by_row_df = price_book.price_settled(get_latest_settled(readings_df, with_meter))

    (block_count,), (row_count,) = map(
        count_agreement_join_shuffle_rows, (by_block_df, by_row_df)
    )
    assert 0 < block_count < row_count / 8
    assert by_block_df.dtypes == by_row_df.dtypes and Counter(
        by_block_df.collect()
    ) == Counter(by_row_df.collect())


@pytest.fixture
def fixed_plans(spark):
    session = without_broadcasts(spark)
    session.conf.set("spark.sql.adaptive.enabled", "false")
    return session


def test_provisional_pricing_shuffles_once_for_both_tariffs_and_packs_raw_readings_in_blocks(
    fixed_plans, small_tables
):
    price_book = load_price_book(fixed_plans, small_tables)
    readings_df = deliveries(fixed_plans, small_tables)

    by_block_df = price_book.price_latest_provisional(readings_df, AS_OF)
    by_row_df = price_book.price_provisional(get_latest_provisional(readings_df), AS_OF)

    (block_count,), (row_count,) = map(
        count_agreement_join_shuffle_rows, (by_block_df, by_row_df)
    )
    assert 0 < block_count < row_count / 8
    assert by_block_df.dtypes == by_row_df.dtypes and Counter(
        by_block_df.collect()
    ) == Counter(by_row_df.collect())


@pytest.mark.parametrize(
    ("ready_made", "readings_a_row"),
    [(pricing.backfill_window, 24), (pricing.unpriced_readings, 8)],
)
def test_price_coverage_queries_shuffle_few_rows(
    fixed_plans, small_tables, ready_made, readings_a_row
):
    (shuffled_count,) = count_agreement_join_shuffle_rows(
        ready_made(fixed_plans, small_tables)
    )

    assert (
        0
        < shuffled_count
        < filter_valid_readings(deliveries(fixed_plans, small_tables)).count()
        / readings_a_row
    )


def test_daily_bitmap_deduplication_returns_each_interval_once(spark):
    half_hours = [
        reading(DAY + slot * HALF_HOUR) for slot in (-1, 0, 30, 31, 32, 47, 48)
    ]
    edge_cases = [
        reading(DAY + 60),
        reading(DAY, length=DAY),
        reading(DAY, length=1),
        reading(DAY, meter_point="008"),
    ]
    df = make_df(spark, "meter_readings", 2 * (half_hours + edge_cases))

    assert collect_sorted(deduplicate_intervals(df, SUPPLY_KEY)) == sorted(
        set(collect_sorted(df, *SUPPLY_KEY, *INTERVAL_COLUMNS))
    )
    assert deduplicate_intervals(df.limit(0), SUPPLY_KEY).isEmpty()


def test_sketch_is_skipped_when_agreements_are_broadcast(spark, awkward_tables):
    with mock.patch.object(
        skew, "frequent_keys", side_effect=AssertionError("No join needs salts")
    ):
        billing.billing_day(spark, awkward_tables)
