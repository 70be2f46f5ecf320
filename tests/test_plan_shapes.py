"""Cluster performance checks: hash joins, predicate pushdown, column pruning and the shared directory."""

import re
from unittest import mock

import pytest

from tallywatt.operators.joins import BROADCAST_BYTES_SETTING
from tallywatt.operators.pricing import PriceBook
from tallywatt.plans import (
    billing,
    billing_sql,
    feeds,
    pricing,
    reports,
    reports_sql,
    tariffs,
    tariffs_sql,
)
from tallywatt.session import new_scratch_path, get_shared_dir
from tests.support import assert_matches_sql, get_physical_plan


@pytest.mark.parametrize(
    "query",
    [
        billing.billing_day,
        billing.tariff_comparison,
        reports.usage_report,
        pricing.electricity_price_at,
    ],
)
def test_pricing_avoids_nested_loop_joins_python_udfs_and_single_partitions(
    spark, awkward_tables, query
):
    plan = get_physical_plan(query(spark, awkward_tables))
    assert not re.findall("NestedLoop|Cartesian|Python|SinglePartition", plan)


def test_daily_bill_scans_readings_once_and_pushes_down_fuel_and_period_filters(
    spark, awkward_tables
):
    session = spark.newSession()
    session.conf.set("spark.sql.maxMetadataStringLength", "10000")
    plan = get_physical_plan(
        billing.billing_day(session, awkward_tables, during=(1000, 2000))
    )

    (scan,) = [line for line in plan.splitlines() if "meter_readings" in line]
    assert "EqualTo(fuel,electricity)" in scan and "received_at" not in scan
    assert (
        "GreaterThanOrEqual(interval_start,1000)" in scan
        and "LessThanOrEqual(interval_start,1999)" in scan
    )
    assert "Sort" not in plan


def test_usage_report_scans_and_prices_settled_readings_once(spark, awkward_tables):
    patcher = mock.patch.object(
        PriceBook,
        "rate_under_tariff",
        autospec=True,
        side_effect=PriceBook.rate_under_tariff,
    )
    with patcher as rate_spy:
        plan = get_physical_plan(reports.usage_report(spark, awkward_tables))
    assert rate_spy.call_count == len(re.findall("FileScan.*ingest_seq", plan)) == 1


def test_costliest_half_hours_applies_group_limit_before_shuffle(spark, awkward_tables):
    assert re.search(
        "WindowGroupLimit.*Partial",
        get_physical_plan(billing.costliest_half_hours(spark, awkward_tables)),
    )


def test_json_body_and_each_timestamp_are_parsed_once(spark, awkward_tables):
    plan = get_physical_plan(feeds.read_consumption_pages(spark, awkward_tables))
    assert (plan.count("from_json"), plan.count("RLIKE")) == (1, 2)


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (reports.usage_report, reports_sql.USAGE_REPORT),
        (billing.tariff_comparison, billing_sql.TARIFF_COMPARISON),
        (tariffs.rate_coverage_gaps, tariffs_sql.RATE_COVERAGE_GAPS),
    ],
    ids=["usage", "comparison", "coverage"],
)
def test_results_match_reference_sql_with_broadcast_disabled(
    spark, awkward_tables, query, sql
):
    session = spark.newSession()
    session.conf.set(BROADCAST_BYTES_SETTING, "0")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    result_df = query(session, awkward_tables)

    assert "Broadcast" not in get_physical_plan(result_df)
    assert_matches_sql(result_df, sql, awkward_tables)


def test_scratch_paths_are_unique_and_under_the_shared_dir(spark):
    first = new_scratch_path(spark, "trial")
    second = new_scratch_path(spark, "trial")
    assert first != second and first.startswith(spark.conf.get("spark.checkpoint.dir"))


def test_shared_dir_config_is_optional_only_in_local_mode():
    session = mock.Mock()
    session.conf.get.return_value = (
        session.sparkContext.getCheckpointDir.return_value
    ) = None

    session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(session)
    session.sparkContext.master = "local[2]"
    get_shared_dir(session)

    session.sparkContext.setCheckpointDir.assert_called_once()
