"""Tests that persistent views match their operators' output in any session and support partition pruning."""

import pytest
from pyspark.sql.functions import col

from tallywatt.functions.clock import DAY
from tallywatt.jobs.views import publish_views
from tallywatt.operators import reports
from tallywatt.operators.billing import GRAINS, bill_lines, roll_up
from tallywatt.operators.readings import with_feed
from tallywatt.operators.tariffs import attach_threshold
from tallywatt.plans.inputs import AS_OF, load_reconciled_usage, create_seeded_store
from tallywatt.sources.store import PRICE, REDUCED_RATES, SAVING_SESSION, TARIFF, USAGE
from tests.support import (
    make_agreement,
    at,
    make_price_book,
    make_df,
    rate,
    reading,
    collect_sorted,
)


def test_each_view_matches_its_operator_output(spark, awkward_tables):
    time_zone = "America/New_York"
    usage_df = load_reconciled_usage(spark, awkward_tables, AS_OF)
    store = create_seeded_store(
        spark,
        awkward_tables,
        TARIFF,
        PRICE,
        REDUCED_RATES,
        SAVING_SESSION,
        usage=usage_df,
    )
    bill_lines_df = bill_lines(
        attach_threshold(store[USAGE].read(), store[TARIFF].read()), time_zone
    ).checkpoint()
    expected_views = {
        "usage_h": reports.build_usage_report(store[USAGE].read(), time_zone),
        "price_h": reports.build_price_report(store[PRICE].read(), time_zone),
        "reduced_rates_h": reports.build_reduced_rates_report(
            store[REDUCED_RATES].read(), time_zone
        ),
        "tariff_h": reports.build_tariff_report(store[TARIFF].read(), time_zone),
        "saving_session_h": reports.build_saving_session_report(
            store[SAVING_SESSION].read(), time_zone
        ),
        "billing_e_hh": bill_lines_df,
        **{
            f"billing_e_{grain}": roll_up(bill_lines_df, grain, time_zone)
            for grain in GRAINS
        },
    }

    assert publish_views(store, time_zone, newest_first=True) == list(expected_views)

    other_session = spark.newSession()
    for name, expected_df in expected_views.items():
        view_df = other_session.table(name).drop("day")
        string_cols = [col(column).cast("string") for column in expected_df.columns]
        assert (view_df.dtypes, collect_sorted(view_df, *string_cols)) == (
            expected_df.dtypes,
            collect_sorted(expected_df, *string_cols),
        ), name
    periods = [row.period for row in other_session.table("billing_e_day").collect()]
    assert periods == sorted(periods, reverse=True)


def test_billing_views_reflect_later_upserts_and_prune_partitions_by_period(
    spark, store, tmp_path
):
    day_start = at("2025-05-01")
    publish_views(store)
    other_session = spark.newSession()
    assert other_session.table("billing_e_day").isEmpty()
    starts = [
        day_start - 1800,
        day_start,
        day_start + DAY - 5400,
        day_start + DAY - 3600,
        day_start + 40 * DAY,
        at("2100-01-01"),
        -9 * DAY,
    ]
    price_book = make_price_book(spark, [make_agreement()], [rate(20)])
    store[USAGE].upsert(
        with_feed(
            price_book.price_provisional(
                make_df(spark, "meter_readings", map(reading, starts)), day_start
            )
        )
    )
    assert collect_sorted(
        other_session.table("billing_e_year"), "period", "kwh_total"
    ) == [("1969", 1), ("2025", 5), ("2100", 1)]

    # Corrupt this day's partition so that any query that scans it fails.
    for path in tmp_path.glob(
        f"store/usage/data/*/part={day_start // DAY + 40}/*.parquet"
    ):
        path.write_bytes(b"x" * path.stat().st_size)

    assert collect_sorted(
        other_session.sql(
            "SELECT kwh_total FROM billing_e_day WHERE period = '2025-05-01'"
        )
    ) == [(3,)]
    assert collect_sorted(
        other_session.sql(
            "SELECT kwh_total FROM billing_e_month WHERE period LIKE '2025-05%'"
        )
    ) == [(4,)]
    assert (
        other_session.sql(
            "SELECT * FROM billing_e_hour WHERE day = '2025-05-01'"
        ).count()
        == 3
    )
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        other_session.table("billing_e_day").collect()
