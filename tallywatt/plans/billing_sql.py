"""DuckDB reference SQL for the ``billing`` queries."""

from tallywatt.plans.fragments_sql import PRODUCT, london_time_sql, price, ratio_sql
from tallywatt.plans.pricing_sql import (
    PRICE_SETTLED_READINGS,
    price_settled_sql,
    with_interval_rates_sql,
    with_threshold_sql,
)
from tallywatt.plans.readings_sql import (
    GAS_UNIT_AUDIT,
    VALID_READINGS,
    latest_readings_sql,
)

_MONTH = f"strftime({london_time_sql('interval_start')}, '%Y-%m')"


def bill_lines_sql(usage_query: str, table_prefix: str = "", more: str = "") -> str:
    """Build SQL that derives bill lines from priced usage, appending the extra columns in ``more``."""
    return f"""
        SELECT account_id, meter_point, interval_start, interval_end, {london_time_sql("interval_start")} AS period,
               round(consumption, 3)::DECIMAL(12,3) AS kwh_total,
               (CASE WHEN reduced_rate_inc_vat > offpeak_threshold THEN kwh_total ELSE 0 END)::DECIMAL(12,3)
                   AS kwh_peak,
               (CASE WHEN reduced_rate_inc_vat <= offpeak_threshold THEN kwh_total ELSE 0 END)::DECIMAL(12,3)
                   AS kwh_offpeak,
               (reduced_price_inc_vat * 0.01)::DECIMAL(16,6) AS cost, reduced_rate_inc_vat AS ppkwh, tariff AS tariffs,
               {more}
        FROM ({with_threshold_sql(usage_query, table_prefix)}) WHERE fuel = 'electricity'"""


def bill_totals_sql(lines_query: str, period_format: str, more: str = "") -> str:
    """Build SQL that aggregates bill lines by account and formatted period, appending the extra columns in ``more``."""
    return f"""
        SELECT account_id, strftime(l.period, '{period_format}') AS period,
               sum(l.kwh_total)::DECIMAL(22,3) AS kwh_total, sum(l.kwh_peak)::DECIMAL(22,3) AS kwh_peak,
               sum(l.kwh_offpeak)::DECIMAL(22,3) AS kwh_offpeak,
               CASE WHEN sum(l.kwh_total) = 0 THEN 0
                    ELSE {ratio_sql("100 * sum(l.kwh_offpeak)", "sum(l.kwh_total)", 1, 20)} END AS percent_offpeak,
               sum(l.cost)::DECIMAL(26,6) AS cost,
               CASE WHEN count(DISTINCT l.ppkwh) = 1 OR sum(l.kwh_total) = 0
                    THEN {ratio_sql("sum(l.ppkwh)", "nullif(count(l.ppkwh), 0)", 2, 20)}
                    ELSE {ratio_sql("100 * sum(l.cost)", "sum(l.kwh_total)", 2, 20)} END AS ppkwh,
               string_agg(DISTINCT l.tariffs, ',' ORDER BY l.tariffs) AS tariffs, {more}
        FROM ({lines_query}) l GROUP BY 1, 2"""


BILLING_HALF_HOUR = bill_lines_sql(PRICE_SETTLED_READINGS)
BILLING_HOUR = bill_totals_sql(BILLING_HALF_HOUR, "%Y-%m-%d %H:00:00")
BILLING_DAY = bill_totals_sql(BILLING_HALF_HOUR, "%Y-%m-%d")
BILLING_WEEK = bill_totals_sql(
    BILLING_HALF_HOUR,
    "%Gwk%V",
    "min(l.period)::DATE || ' ~> ' || max(l.period)::DATE AS dates",
)
BILLING_MONTH = bill_totals_sql(BILLING_HALF_HOUR, "%Y-%m")
BILLING_YEAR = bill_totals_sql(BILLING_HALF_HOUR, "%Y")
ARCHIVED_DAILY_BILLS = BILLING_DAY

GAS_BILL_MONTH = f"""
    WITH factors AS (
        SELECT upper(trim(region)) AS letter, day_start,
               {ratio_sql("arg_max(mj_per_m3, publication_id)::DECIMAL(20,4) * 102264", "360000", 4, 8)} AS factor
        FROM calorific_values WHERE mj_per_m3 > 0 GROUP BY ALL
    ), converted AS (
        SELECT account_id, {_MONTH} AS period, unit, rate_inc_vat,
               round(u.consumption::DECIMAL(20,4) * if(unit = 'm3', coalesce(factor, 11.2206), 1.0000), 4) AS energy
        FROM ({PRICE_SETTLED_READINGS}) u JOIN ({GAS_UNIT_AUDIT}) USING (account_id, meter_point, meter)
        LEFT JOIN factors ON letter = right(tariff, 1) AND day_start = interval_start // 86400 * 86400
        WHERE fuel = 'gas'
    )
    SELECT account_id, period, count(*) AS readings, sum(energy)::DECIMAL(22,4) AS kwh,
           coalesce(sum(energy) FILTER (unit = 'm3'), 0)::DECIMAL(22,4) AS converted_kwh,
           coalesce(sum(energy) FILTER (unit = 'unknown'), 0)::DECIMAL(22,4) AS unverified_kwh,
           sum(round(energy * rate_inc_vat, 4) * 0.01)::DECIMAL(26,6) AS cost
    FROM converted GROUP BY account_id, period"""

COSTLIEST_HALF_HOURS = f"""
    SELECT account_id, month AS period,
           (row_number() OVER (PARTITION BY account_id, month
                               ORDER BY cost DESC, interval_start, meter_point, interval_end))::INT AS place,
           meter_point, interval_start, interval_end, kwh_total, ppkwh, cost,
           (sum(cost) OVER (PARTITION BY account_id, month))::DECIMAL(26,6) AS month_cost
    FROM (SELECT *, {_MONTH} AS month FROM ({BILLING_HALF_HOUR})) QUALIFY place <= 10"""

RUNNING_SPEND = f"""
    WITH bills AS (
        SELECT account_id, period::DATE AS bill_date, cost FROM ({BILLING_DAY})
    ), calendar AS (
        SELECT account_id, unnest(generate_series(min(bill_date), max(bill_date), INTERVAL 1 DAY))::DATE AS bill_date
        FROM bills GROUP BY account_id
    ), earlier AS (
        SELECT account_id, c.bill_date, c.bill_date - b.bill_date AS ago, b.cost AS spent
        FROM calendar c JOIN bills b USING (account_id) WHERE b.bill_date <= c.bill_date
    )
    SELECT account_id, bill_date, bool_or(ago = 0) AS billed,
           coalesce(sum(spent) FILTER (ago = 0), 0)::DECIMAL(26,6) AS cost,
           coalesce(sum(spent) FILTER (ago < day(bill_date)), 0)::DECIMAL(26,6) AS month_to_date,
           coalesce(sum(spent) FILTER (ago < 7), 0)::DECIMAL(26,6) AS last_7_days,
           coalesce(sum(spent) FILTER (ago BETWEEN 7 AND 13), 0)::DECIMAL(26,6) AS previous_7_days
    FROM earlier GROUP BY account_id, bill_date"""

EXPORT_ITEMISED_BILLS = f"""
    SELECT account_id, row_number() OVER bill AS line_no, meter_point, interval_start, period, kwh_total, cost, tariffs,
           (sum(cost) OVER bill)::DECIMAL(26,6) AS cost_so_far
    FROM ({BILLING_HALF_HOUR})
    WINDOW bill AS (PARTITION BY account_id ORDER BY interval_start DESC, meter_point, interval_end)"""

_KNOWN_AT_BILLING_RUN = latest_readings_sql(
    f"{VALID_READINGS} AND feed = 'settled' AND received_at < '2025-04-01 00:00:00+00'"
)

BILL_RESTATEMENT = f"""
    SELECT account_id, period, coalesce(b.kwh_total, 0) AS billed_kwh, coalesce(f.kwh_total, 0) AS final_kwh,
           coalesce(b.cost, 0) AS billed_cost, coalesce(f.cost, 0) AS final_cost,
           (final_cost - billed_cost)::DECIMAL(26,6) AS adjustment
    FROM ({bill_totals_sql(bill_lines_sql(price_settled_sql(_KNOWN_AT_BILLING_RUN)), "%Y-%m-%d")}) b
    FULL JOIN ({BILLING_DAY}) f USING (account_id, period)
    WHERE period < '2025-04-01' AND (billed_kwh <> final_kwh OR billed_cost <> final_cost)"""

PROMOTION_SAVINGS = f"""
    SELECT account_id, fuel, {_MONTH} AS period, sum(u.consumption)::DECIMAL(22,4) AS consumption,
           coalesce(sum(u.consumption) FILTER (reduced_rate_inc_vat <> rate_inc_vat), 0)::DECIMAL(22,4)
               AS promoted_consumption,
           sum(price_inc_vat)::DECIMAL(26,4) AS base_pence, sum(reduced_price_inc_vat)::DECIMAL(26,4) AS due_pence,
           sum(price_inc_vat - reduced_price_inc_vat)::DECIMAL(26,4) AS saved_pence,
           sum(reduced_price_inc_vat - reduced_price_exc_vat)::DECIMAL(26,4) AS vat_pence
    FROM ({PRICE_SETTLED_READINGS}) u GROUP BY 1, 2, 3"""

PRODUCT_REVENUE = f"""
    WITH levels AS (
        SELECT *, unnest(['month', 'product', 'fuel']) AS grain, unnest([{PRODUCT}, {PRODUCT}, 'all']) AS product,
               unnest([{_MONTH}, 'all', 'all']) AS period
        FROM ({PRICE_SETTLED_READINGS})
    )
    SELECT grain, fuel, product, period, count(DISTINCT account_id) AS accounts, count(*) AS readings,
           sum(consumption)::DECIMAL(22,4) AS consumption, sum(reduced_price_exc_vat)::DECIMAL(26,4) AS net_pence,
           sum(reduced_price_inc_vat)::DECIMAL(26,4) AS gross_pence
    FROM levels GROUP BY 1, 2, 3, 4"""

TARIFF_COMPARISON = f"""
    WITH actual AS (
        SELECT account_id, fuel, interval_start, interval_end, consumption, right(tariff, 1) AS region,
               reduced_price_inc_vat AS paid, count(*) OVER (PARTITION BY account_id) AS all_readings
        FROM ({PRICE_SETTLED_READINGS}) WHERE fuel = 'electricity'
    ), offered AS (
        SELECT * FROM actual JOIN (SELECT DISTINCT tariff FROM unit_rates WHERE tariff LIKE 'E-%')
        ON right(tariff, 1) = region
    ), totals AS (
        SELECT account_id, tariff AS candidate, count(*) AS readings, max(all_readings) - count(*) AS missed,
               sum({price("reduced_rate_inc_vat")})::DECIMAL(26,4) AS candidate_pence,
               sum(paid)::DECIMAL(26,4) AS actual_pence
        FROM ({with_interval_rates_sql("FROM offered")}) WHERE rate_inc_vat IS NOT NULL GROUP BY 1, 2
    )
    SELECT *, (rank() OVER (PARTITION BY account_id ORDER BY candidate_pence - actual_pence))::INT AS cost_rank
    FROM totals"""
