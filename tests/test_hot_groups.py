"""Skew-handling operators that split a group across tasks match a single pass over the whole group."""

import random
from itertools import accumulate

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, expr, lit, spark_partition_id

from tallywatt.functions.clock import HOUR
from tallywatt.operators.blocks import (
    SLOTS_PER_BLOCK,
    get_latest_per_reading,
    aggregate_per_reading,
)
from tallywatt.operators.intervals import merge_intervals
from tallywatt.operators.joins import (
    BROADCAST_BYTES_SETTING,
    SpanIndex,
    fits_broadcast,
    join_dimension,
)
from tallywatt.operators.ordering import with_running_totals
from tallywatt.operators.versions import get_latest_version
from tests.support import make_df, get_physical_plan, reading, collect_sorted


@settings(max_examples=10, deadline=None)
@given(
    st.lists(
        st.tuples(st.integers(0, 150), st.sampled_from([0, 1, 1, 2, 5, 60])),
        min_size=10,
        max_size=40,
    ),
    st.sampled_from([0, HOUR - 1, HOUR]),
)
def test_intervals_merge_across_days(spark, hour_spans, max_gap):
    intervals = sorted(
        (start * HOUR, (start + length) * HOUR) for start, length in hour_spans
    )
    expected = []
    for start, end in intervals:
        if expected and start <= expected[-1][1] + max_gap:
            prev_start, prev_end, count = expected.pop()
            expected.append((prev_start, max(prev_end, end), count + 1))
        else:
            expected.append((start, end, 1))

    df = make_df(
        spark,
        "owner int, first bigint, last bigint, n int",
        [(1, *bounds, 1) for bounds in intervals],
    )
    assert (
        collect_sorted(
            merge_intervals(df, ["owner"], "first", "last", ["n"], max_gap),
            "first",
            "last",
            "n",
        )
        == expected
    )


def test_running_totals_accumulate_across_chunks(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "13")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rng = random.Random(3)
    amounts = {
        owner: [rng.randrange(-5, 9) for _ in range(size)]
        for owner, size in enumerate([1, 400, 3, 90, 2])
    }
    rows = [
        (owner, position, amount)
        for owner in amounts
        for position, amount in enumerate(amounts[owner])
    ]
    unordered_df = make_df(
        session, "owner int, place int, amount int", rng.sample(rows, len(rows))
    )

    sum_exprs = {"line": lit(1), "total": col("amount")}
    totals_df = with_running_totals(
        unordered_df, ["owner"], [asc("place")], sum_exprs, chunk_rows=15
    )

    assert collect_sorted(totals_df, "owner", "place", "line", "total") == [
        (owner, position, position + 1, total)
        for owner in amounts
        for position, total in enumerate(accumulate(amounts[owner]))
    ]


@pytest.mark.parametrize("limit", ["100000", "0"], ids=["broadcast", "shuffled"])
def test_span_index_aggregates_only_fully_contained_readings(spark, limit):
    session = spark.newSession()
    session.conf.set(BROADCAST_BYTES_SETTING, limit)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    periods_df = make_df(
        session,
        "owner int, first bigint, last bigint",
        [(1, 20 * HOUR, 50 * HOUR), (2, 0, HOUR)],
    )
    rows = [(1, hour * HOUR, (hour + 2) * HOUR) for hour in (19, 20, 23, 48, 49)]
    readings_df = make_df(
        session, "owner int, interval_start bigint, interval_end bigint", rows
    )

    span_index = SpanIndex(periods_df, ["owner"], "first", "last")

    assert collect_sorted(span_index.keep_inside(readings_df)) == rows[1:4]
    assert collect_sorted(
        span_index.totals(readings_df, F.count("interval_start").alias("n")),
        "owner",
        "n",
    ) == [(1, 3), (2, 0)]


def test_shuffle_join_splits_hot_key_further_than_salting_alone(spark):
    session = spark.newSession()
    session.conf.set(BROADCAST_BYTES_SETTING, "0")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "32")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "16k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "16k")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    facts_df = session.range(90_000, numPartitions=10).selectExpr(
        "id", "IF(id % 3 = 0, 0, id) AS owner"
    )
    dimension_df = session.range(1000).selectExpr("id AS owner").alias("known")

    joined_df = join_dimension(
        facts_df.alias("fact"),
        dimension_df,
        expr("fact.owner = known.owner"),
        1000,
        ["owner"],
        ["owner"],
    )

    partition_sizes = [
        count
        for _, count, _ in joined_df.groupBy(spark_partition_id())
        .agg(F.count("*"), F.sum("id"))
        .collect()
    ]
    assert sum(partition_sizes) == 90_000 and max(partition_sizes) < 9_000


def test_wide_rows_reach_the_broadcast_limit_sooner(spark):
    narrow_df = make_df(spark, "id bigint", [])
    wide_df = make_df(spark, "meter_readings", [])
    assert (
        fits_broadcast(narrow_df, 4_000_000)
        and fits_broadcast(wide_df, 500_000)
        and not fits_broadcast(wide_df, 4_000_000)
    )


def test_block_aggregation_matches_plain_group_by(spark):
    rng = random.Random(9)
    starts = [
        1800 * rng.randrange(3 * SLOTS_PER_BLOCK) + rng.choice([0, 0, 0, 1, 900])
        for _ in range(600)
    ]
    rows = [
        reading(start, seq, seq, length=rng.choice([1800, 1800, 1, 3600]))
        for seq, start in enumerate(starts)
    ]
    readings_df = make_df(spark, "meter_readings", rows + rows[:1] * 300)
    aggregates = {"last": "max_by(consumption, ingest_seq)", "copies": "count(*)"}

    expected_df = readings_df.groupBy(
        "account_id", "interval_start", "interval_end"
    ).agg(*map(expr, aggregates.values()))

    assert collect_sorted(
        aggregate_per_reading(readings_df, ["account_id"], aggregates)
    ) == collect_sorted(expected_df)


def test_latest_per_reading_deduplicates_across_meters_without_sort_aggregate(spark):
    rng = random.Random(2)
    rows = [
        reading(
            1800 * rng.randrange(5 * SLOTS_PER_BLOCK), seq, seq, meter=rng.choice("ABC")
        )
        for seq in range(120)
    ]
    expected = {
        row["interval_start"]: (row["interval_start"], row["meter"], row["consumption"])
        for row in rows
    }

    latest_df = get_latest_per_reading(
        make_df(spark, "meter_readings", rows * 2),
        ["fuel"],
        "meter",
        "consumption",
        "ingest_seq",
    )

    assert collect_sorted(
        latest_df, "interval_start", "meter", "consumption"
    ) == sorted(expected.values())
    assert "SortAggregate" not in get_physical_plan(latest_df)


def test_latest_version_returns_whole_row_including_nulls(spark):
    df = make_df(
        spark,
        "id int, note string, version int",
        [(1, "old", 1), (1, None, 2), (1, None, 2), (2, "x", 1)],
    )
    assert collect_sorted(get_latest_version(df, ["id"], ["version"])) == [
        (1, None, 2),
        (2, "x", 1),
    ]
