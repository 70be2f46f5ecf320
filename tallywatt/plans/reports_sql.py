"""DuckDB SQL equivalents of the queries in ``reports``."""

from tallywatt.plans.billing_sql import bill_lines_sql
from tallywatt.plans.fragments_sql import london_time_sql
from tallywatt.plans.pricing_sql import RECONCILE_USAGE

_VALIDITY = f"{london_time_sql('valid_from')} AS valid_from, {london_time_sql('valid_to')} AS valid_to"

USAGE_REPORT = f"""
    SELECT account_id, meter_point,
           {london_time_sql("interval_start")} AS interval_start, {london_time_sql("interval_end")} AS interval_end,
           consumption, meter, tariff, fuel, rate_exc_vat, rate_inc_vat, price_exc_vat, price_inc_vat,
           reduced_rate_inc_vat, reduced_rate_exc_vat, reduced_price_exc_vat, reduced_price_inc_vat
    FROM ({RECONCILE_USAGE})"""

PRICE_REPORT = f"SELECT {_VALIDITY}, value_exc_vat, value_inc_vat, comment, tariff, rate_type FROM unit_rates"

REDUCED_RATES_REPORT = (
    f"SELECT {_VALIDITY}, value_exc_vat, value_inc_vat, comment FROM reduced_rates"
)

TARIFF_REPORT = (
    f"SELECT account_id, {_VALIDITY}, tariff, offpeak_threshold FROM agreements"
)

SAVING_SESSION_REPORT = f"""
    SELECT session_id, account_id, code, {london_time_sql("start_at")} AS start_at, {london_time_sql("end_at")} AS end_at,
           points, floor(points / 8)::BIGINT AS reward
    FROM saving_sessions"""

_ROLLUP_SUMMARIES = " ".join(
    f"""UNION ALL SELECT 'billing_e_{grain}',
            (SELECT count(DISTINCT (account_id, strftime(period, '{period_format}'))) FROM bill), * FROM totals"""
    for grain, period_format in {
        "hour": "%Y%j%H",
        "day": "%Y%j",
        "week": "%G%V",
        "month": "%Y%m",
        "year": "%Y",
    }.items()
)

PUBLISH_REPORT_VIEWS = f"""
    WITH bill AS ({bill_lines_sql(RECONCILE_USAGE)}), totals AS (
        SELECT coalesce(sum(kwh_total), 0)::DECIMAL(22,3) AS kwh_total,
               coalesce(sum(kwh_offpeak), 0)::DECIMAL(22,3) AS kwh_offpeak,
               coalesce(sum(cost), 0)::DECIMAL(26,6) AS cost
        FROM bill
    )
    SELECT 'billing_e_hh' AS view_name, (SELECT count(*) FROM bill) AS row_count, * FROM totals
    {_ROLLUP_SUMMARIES}
    UNION ALL SELECT 'usage_h', count(*), NULL, NULL, NULL FROM ({USAGE_REPORT})
    UNION ALL SELECT 'price_h', count(*), NULL, NULL, NULL FROM unit_rates
    UNION ALL SELECT 'reduced_rates_h', count(*), NULL, NULL, NULL FROM reduced_rates
    UNION ALL SELECT 'tariff_h', count(*), NULL, NULL, NULL FROM agreements
    UNION ALL SELECT 'saving_session_h', count(*), NULL, NULL, NULL FROM saving_sessions"""
