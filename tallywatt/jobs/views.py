"""Publish the eleven reports as persistent views that analysts can query in SQL.

The catalog stores views as SQL text, so the logic of ``operators.reports`` and ``operators.billing`` is duplicated
here in SQL. The views last as long as the catalog does: with a metastore, they persist across sessions.
"""

from collections.abc import Iterable
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame, SparkSession

from tallywatt.functions.clock import BILLING_ZONE, DAY
from tallywatt.jobs.upgrade import upgrade_rate_table
from tallywatt.operators.reports import POINTS_PER_PENNY
from tallywatt.schemas import (
    BILLED_KWH_DECIMAL,
    BILLED_KWH_SUM_DECIMAL,
    ELECTRICITY,
    OPEN_END_EPOCH,
    POUNDS_DECIMAL,
    POUNDS_SUM_DECIMAL,
    SETTLED,
)
from tallywatt.sources.store import (
    PRICE,
    REDUCED_RATES,
    SAVING_SESSION,
    TARIFF,
    USAGE,
    TableStore,
)
from tallywatt.sources.table import TableSpec

_BILL_PREFIX = "billing_e_"
_BILL_TOTALS = {
    "kwh_total": BILLED_KWH_SUM_DECIMAL,
    "kwh_offpeak": BILLED_KWH_SUM_DECIMAL,
    "cost": POUNDS_SUM_DECIMAL,
}

# SQL for the period label at each grain, derived from a bill line's local ``day`` and wall-clock ``period``.
_PERIOD_EXPRESSIONS = {
    "hour": "format_string('%s %02d:00:00', string(day), hour(period))",
    "day": "string(day)",
    "week": "format_string('%04dwk%02d', extract(YEAROFWEEK FROM day), weekofyear(day))",
    "month": "substring_index(string(day), '-', 2)",
    "year": "string(year(day))",
}


def publish_views(
    store: TableStore,
    zone: str = BILLING_ZONE,
    newest_first: bool = False,
    settled_only: bool = False,
) -> list[str]:
    """Create or replace the report views in the current database, and return their names. No rows are modified.

    The views reflect later writes in every session that shares the catalog. The billing views include readings from
    both feeds unless ``settled_only`` is set. Filtering a billing view on ``period`` enables partition pruning; for
    the line-level and hourly views, filter on ``day`` instead.
    """
    upgrade_rate_table(store)
    tables = {
        spec: store[spec].register()
        for spec in (USAGE, PRICE, REDUCED_RATES, TARIFF, SAVING_SESSION)
    }

    def report_sql(spec: TableSpec, select_template: str, *epoch_cols: str) -> str:
        local_timestamps = ", ".join(
            f"{_local_timestamp_sql(name, zone)} AS {name}" for name in epoch_cols
        )
        return f"SELECT {select_template.format(local_timestamps)} FROM {tables[spec]} stored"

    def apply_order(sql: str, column: str) -> str:
        return f"{sql} ORDER BY {column} DESC" if newest_first else sql

    validity_cols = ("valid_from", "valid_to")
    rate_select = "{}, value_exc_vat, value_inc_vat, comment"
    usage_select = """account_id, meter_point, {}, consumption, meter, tariff, fuel, rate_exc_vat, rate_inc_vat, price_exc_vat,
        price_inc_vat, reduced_rate_inc_vat, reduced_rate_exc_vat, reduced_price_exc_vat, reduced_price_inc_vat"""
    session_select = f"session_id, account_id, code, {{}}, points, floor(points / {POINTS_PER_PENNY}) AS reward"
    lines_sql = _bill_lines_sql(tables[USAGE], tables[TARIFF], zone, settled_only)
    lines_sql = _join_calendar_sql(lines_sql, store[USAGE].snapshot().partition_days)
    views = {
        "usage_h": report_sql(USAGE, usage_select, "interval_start", "interval_end"),
        "price_h": report_sql(
            PRICE, f"{rate_select}, tariff, rate_type", *validity_cols
        ),
        "reduced_rates_h": apply_order(
            report_sql(REDUCED_RATES, rate_select, *validity_cols), "stored.valid_to"
        ),
        "tariff_h": report_sql(
            TARIFF, "account_id, {}, tariff, offpeak_threshold", *validity_cols
        ),
        "saving_session_h": apply_order(
            report_sql(SAVING_SESSION, session_select, "start_at", "end_at"),
            "stored.start_at",
        ),
        f"{_BILL_PREFIX}hh": apply_order(lines_sql, "interval_start"),
        **{
            _BILL_PREFIX
            + grain: apply_order(_bill_totals_sql(lines_sql, grain), "period")
            for grain in _PERIOD_EXPRESSIONS
        },
    }
    for name, sql in views.items():
        store.spark.sql(f"CREATE OR REPLACE VIEW {name} AS {sql}")
    return list(views)


def _local_timestamp_sql(epoch_col: str, zone: str) -> str:
    local_seconds = f"unix_seconds(from_utc_timestamp(timestamp_seconds({epoch_col}), '{ZoneInfo(zone).key}'))"
    return f"TIMESTAMP_NTZ '1970-01-01 00:00:00' + CAST({local_seconds} AS INTERVAL SECOND)"


def _bill_lines_sql(
    usage_table: str, agreements_table: str, zone: str, settled_only: bool
) -> str:
    """Build the bill line query.

    Agreements are collected into one row per account and tariff, in precedence order, so the join cannot duplicate
    lines. A shuffle hash join avoids sorting all usage; the agreements may grow too large to broadcast over the
    lifetime of the view.
    """
    return f"""
        SELECT account_id, meter_point, interval_start, interval_end, period, kwh_total,
               IF(ppkwh > threshold, kwh_total, 0.000) AS kwh_peak,
               IF(ppkwh <= threshold, kwh_total, 0.000) AS kwh_offpeak,
               CAST(reduced_price_inc_vat * 0.01 AS {POUNDS_DECIMAL}) AS cost, ppkwh, tariff AS tariffs, part
        FROM (
            SELECT /*+ SHUFFLE_HASH(agreed) */ *, {_local_timestamp_sql("interval_start", zone)} AS period,
                   CAST(consumption AS {BILLED_KWH_DECIMAL}) AS kwh_total, reduced_rate_inc_vat AS ppkwh,
                   get(filter(held, one -> one.valid_from <= interval_start AND interval_end <= one.valid_to), 0)
                       .offpeak_threshold AS threshold
            FROM {usage_table} LEFT JOIN (
                SELECT account_id, tariff,
                       sort_array(collect_list(struct(~valid_from, valid_to, valid_from, offpeak_threshold))) AS held
                FROM {agreements_table} GROUP BY account_id, tariff) agreed USING (account_id, tariff)
            WHERE fuel = '{ELECTRICITY}' {f"AND feed = '{SETTLED}'" if settled_only else ""})"""


def _join_calendar_sql(lines_sql: str, partition_days: int) -> str:
    """Add each line's local ``day`` by joining a calendar that maps days to their candidate partitions.

    A filter on ``day`` is pushed down to the calendar, which enables dynamic partition pruning. Days outside the
    calendar's range all fall in the first or last partition.
    """
    last_day = OPEN_END_EPOCH // DAY + 1
    return f"""
        SELECT /*+ BROADCAST(calendar) */ line.* EXCEPT (part), day
        FROM ({lines_sql}) line JOIN (
            SELECT date_from_unix_date(int(id)) AS day,
                   explode(sequence((id - 1) div {partition_days}, (id + 1) div {partition_days})) AS part
            FROM range(-1, {last_day + 1})) calendar ON line.part = calendar.part AND date(period) = day
        UNION ALL
        SELECT * EXCEPT (part), date(period) FROM ({lines_sql})
        WHERE part IN (0, {OPEN_END_EPOCH // DAY // partition_days}) AND unix_date(date(period)) NOT BETWEEN -1 AND {last_day}"""


def _bill_totals_sql(lines_sql: str, grain: str) -> str:
    extra_cols = {
        "hour": ", day",
        "week": ", concat_ws(' ~> ', string(min(day)), string(max(day))) AS dates",
    }
    kwh_sums = (
        f"CAST(sum({name}) AS {BILLED_KWH_SUM_DECIMAL}) AS {name}"
        for name in ("kwh_total", "kwh_peak", "kwh_offpeak")
    )
    offpeak_percent = _rounded_ratio_sql("sum(kwh_offpeak) * 100", "sum(kwh_total)", 1)
    mean_rate = _rounded_ratio_sql("sum(ppkwh)", "count(ppkwh)", 2)
    cost_per_kwh = _rounded_ratio_sql("sum(cost) * 100", "sum(kwh_total)", 2)
    return f"""
        SELECT account_id, label AS period, {", ".join(kwh_sums)},
               CAST(nvl({offpeak_percent}, 0) AS decimal(20,1)) AS percent_offpeak,
               CAST(sum(cost) AS {POUNDS_SUM_DECIMAL}) AS cost,
               CAST(IF(min(ppkwh) = max(ppkwh) OR sum(kwh_total) = 0, {mean_rate}, {cost_per_kwh}) AS decimal(20,2))
                   AS ppkwh,
               array_join(sort_array(collect_set(tariffs)), ',') AS tariffs {extra_cols.get(grain, "")}
        FROM (SELECT *, {_PERIOD_EXPRESSIONS[grain]} AS label FROM ({lines_sql})) GROUP BY ALL"""


def _rounded_ratio_sql(numerator: str, denominator: str, scale: int) -> str:
    """Build the SQL equivalent of ``functions.money.rounded_ratio``."""
    return f"round(({numerator} * {10 ** (scale + 1)} div nullif({denominator}, 0)) * 1e-{scale + 1}BD, {scale})"


def summarise_views(spark: SparkSession, view_names: Iterable[str]) -> DataFrame:
    """Return each view's row count and, for billing views, the totals that must reconcile across them."""

    def summary_sql(name: str) -> str:
        totals = [
            f"CAST({f'nvl(sum({column}), 0)' if name.startswith(_BILL_PREFIX) else 'NULL'} AS {data_type}) AS {column}"
            for column, data_type in _BILL_TOTALS.items()
        ]
        return f"SELECT '{name}' AS view_name, count(*) AS row_count, {', '.join(totals)} FROM {name}"

    return spark.sql(" UNION ALL ".join(map(summary_sql, view_names)))
