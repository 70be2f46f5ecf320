"""The temporal lookup matches a brute-force scan on every execution path."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import spark_partition_id

from tallywatt.functions.clock import DAY
from tallywatt.operators.joins import BROADCAST_BYTES_SETTING
from tallywatt.operators.lookup import MAX_SMALL_GROUP_ROWS, TemporalLookup
from tallywatt.operators.precedence import (
    build_candidates,
    resolve_large_groups,
    resolve_small_groups,
    build_timeline,
)
from tallywatt.schemas import OPEN_END_EPOCH
from tests.support import at, make_df, get_physical_plan, collect_sorted

DIMENSION_SCHEMA = "owner bigint, valid_from bigint, valid_to bigint, label string"
FACT_SCHEMA = "owner bigint, interval_start bigint, interval_end bigint"
BASE_TIME = at("2025-01-01")


def instant(rng):
    return BASE_TIME + rng.randrange(-20, 200) * DAY // 4 + rng.choice([0, 0, 0, 1, -1])


def make_dimension_rows(rng, group_sizes):
    def make_row(owner):
        start = rng.choice([instant(rng)] * 9 + [0, -(2**63)])
        ends = [
            start + DAY // 4,
            start + 3 * DAY,
            instant(rng),
            instant(rng),
            start,
            OPEN_END_EPOCH,
            2**63 - 1,
        ]
        return owner, start, rng.choice(ends), rng.choice("abcdefgh")

    return [
        make_row(owner) for owner, size in enumerate(group_sizes) for _ in range(size)
    ]


def winner(rows, owner, start, end):
    matches = [
        (-valid_from, valid_to, label)
        for key, valid_from, valid_to, label in rows
        if key == owner and valid_from <= start and end <= valid_to
    ]
    return min(matches)[2] if matches else None


@pytest.mark.parametrize("broadcast", [True, False], ids=["broadcast", "salted"])
@pytest.mark.parametrize(
    "largest", [40, 8 * MAX_SMALL_GROUP_ROWS], ids=["ordinary", "crowded"]
)
@pytest.mark.parametrize("dense", [False, True], ids=["by key", "by day"])
def test_lookup_matches_brute_force_scan(spark, dense, largest, broadcast):
    session = spark.newSession()
    session.conf.set(BROADCAST_BYTES_SETTING, "100000000" if broadcast else "0")
    rng = random.Random(largest + dense)
    rows = make_dimension_rows(rng, [largest, 1, 2, 3, 5, 8, 13])
    starts = [
        rng.choice([instant(rng)] * 9 + [0, OPEN_END_EPOCH - 1]) for _ in range(1500)
    ]
    facts = [
        (rng.randrange(8), start, start + rng.choice([1, DAY // 4, DAY, 30 * DAY]))
        for start in starts
    ]

    lookup = TemporalLookup(
        make_df(session, DIMENSION_SCHEMA, rows), ["owner"], ["label"], dense
    )
    result_df = lookup.containing(make_df(session, FACT_SCHEMA, facts))

    assert ("salt" in get_physical_plan(result_df)) is not broadcast
    assert collect_sorted(result_df) == [
        (*fact, winner(rows, *fact)) for fact in sorted(facts)
    ]


def test_salting_spreads_only_the_hot_key_even_within_a_single_day(spark):
    session = spark.newSession()
    session.conf.set(BROADCAST_BYTES_SETTING, "0")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "97")
    facts_df = session.range(9000, numPartitions=2).selectExpr(
        "IF(id % 3 = 0, 0, id % 900) AS owner",
        "string(id % 7) AS meter_point",
        f"{BASE_TIME} + id % 47 * 1800 AS instant",
    )
    dimension_df = make_df(
        session,
        DIMENSION_SCHEMA,
        [(owner, 0, OPEN_END_EPOCH, "a") for owner in range(900)],
    )

    result_df = TemporalLookup(dimension_df, ["owner"], ["label"]).at(
        facts_df, "instant"
    )

    rows = result_df.select("owner", spark_partition_id(), "label").collect()
    assert [label for *_, label in rows] == ["a"] * 9000
    partitions_per_key = Counter(owner for owner, *_ in set(rows))
    # The hot key has a third of the rows, so it gets 65 salts (2 * 97 partitions / 3). Some hash to the same partition.
    assert partitions_per_key.pop(0) >= 40 and set(partitions_per_key.values()) == {1}


@pytest.mark.parametrize("resolve", [resolve_small_groups, resolve_large_groups])
def test_nested_intervals_produce_at_most_two_ranges_each(spark, resolve):
    nested_df = make_df(
        spark, DIMENSION_SCHEMA, [(1, depth, 1000 - depth, "a") for depth in range(100)]
    )
    assert (
        resolve(build_candidates(nested_df, ["owner"], ["label"]), ["owner"]).count()
        == 199
    )


def test_point_in_time_lookup_treats_valid_to_as_exclusive(spark):
    lookup = TemporalLookup(
        make_df(spark, DIMENSION_SCHEMA, [(1, 10, 20, "a")]), [], ["label"], dense=True
    )
    result_df = lookup.at(
        make_df(spark, "instant bigint", [(9,), (10,), (19,), (20,)]), "instant"
    )
    assert collect_sorted(result_df) == [(9, None), (10, "a"), (19, "a"), (20, None)]


@pytest.mark.parametrize("dense", [False, True])
def test_empty_lookup_preserves_all_fact_rows(spark, dense):
    lookup = TemporalLookup(
        make_df(spark, DIMENSION_SCHEMA, []), ["owner"], ["label"], dense
    )
    assert collect_sorted(
        lookup.containing(make_df(spark, FACT_SCHEMA, [(1, 0, 1)]))
    ) == [(1, 0, 1, None)]


def test_timeline_covers_each_timestamp_once_with_the_highest_precedence_row(spark):
    rng = random.Random(5)
    rows = make_dimension_rows(rng, [300, 1, 2, 5, 9])
    spans = collect_sorted(
        build_timeline(make_df(spark, DIMENSION_SCHEMA, rows), ["owner"], ["label"])
    )
    for owner, timestamp in ((rng.randrange(5), instant(rng)) for _ in range(1500)):
        matching_labels = [
            label
            for key, start, end, label in spans
            if key == owner and start <= timestamp < end
        ]
        assert (matching_labels or [None]) == [
            winner(rows, owner, timestamp, timestamp + 1)
        ]
