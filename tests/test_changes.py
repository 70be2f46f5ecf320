"""Tests that diffing two versions of effective-dated rows finds every interval whose lookup result changes."""

import random
from tallywatt.operators.intervals import with_covered_seconds
from tests.support import make_df, collect_sorted
from tests.test_lookup import FACT_SCHEMA

LAST = 16


def test_covered_seconds_match_brute_force_count(spark):
    rng, hour = random.Random(2), 3600

    def generate_intervals(count):
        starts = [(rng.randrange(4), rng.randrange(-50, 900)) for _ in range(count)]
        return {
            (owner, start, start + rng.choice([-3, 0, 1, 2, 5, 24, 400]))
            for owner, start in starts
        }

    def to_df(rows):
        return make_df(
            spark,
            FACT_SCHEMA,
            [(owner, start * hour, end * hour) for owner, start, end in rows],
        )

    query_intervals = generate_intervals(300)
    covering_intervals = generate_intervals(25)
    covered = {
        (owner, instant)
        for owner, start, end in covering_intervals
        for instant in range(start, end)
    }

    assert collect_sorted(
        with_covered_seconds(
            to_df(query_intervals), to_df(covering_intervals), ["owner"]
        )
    ) == [
        (
            owner,
            start * hour,
            end * hour,
            hour * sum((owner, instant) in covered for instant in range(start, end)),
        )
        for owner, start, end in sorted(query_intervals)
    ]
