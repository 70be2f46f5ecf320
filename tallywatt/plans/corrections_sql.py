"""DuckDB reference SQL for the ``corrections`` queries, using a full recomputation and a diff of the results."""

from tallywatt.plans.billing_sql import BILLING_DAY, bill_lines_sql, bill_totals_sql
from tallywatt.plans.fragments_sql import READING_KEY, SUPPLY, merge_spans_sql
from tallywatt.plans.imports_sql import NEW_PRICES
from tallywatt.plans.pricing_sql import price_settled_sql
from tallywatt.plans.readings_sql import SETTLED_READINGS
from tallywatt.plans.streams_sql import STREAM_USAGE_IMPORT
from tallywatt.plans.tariffs_sql import agreements_with_fuel_sql

_EFFECTIVE_AGREEMENT = (
    "first((tariff, offpeak_threshold) ORDER BY valid_from DESC, valid_to, tariff)"
)

AGREEMENT_CHANGES = f"""
    WITH {NEW_PRICES}, held AS (
        SELECT *, false AS is_new FROM ({agreements_with_fuel_sql("agreements")})
        UNION ALL SELECT *, true FROM ({agreements_with_fuel_sql("new_agreements")})
    ), pieces AS (
        SELECT *, lead(span_start) OVER (PARTITION BY account_id, fuel ORDER BY span_start) AS span_end
        FROM (SELECT DISTINCT account_id, fuel, unnest([valid_from, valid_to]) AS span_start FROM held)
    ), differing AS (
        SELECT account_id, fuel, span_start, span_end FROM pieces JOIN held USING (account_id, fuel)
        WHERE valid_from <= span_start AND span_start < valid_to GROUP BY account_id, fuel, span_start, span_end
        HAVING {_EFFECTIVE_AGREEMENT} FILTER (is_new) IS DISTINCT FROM {_EFFECTIVE_AGREEMENT} FILTER (NOT is_new)
    ) {merge_spans_sql("differing", "account_id, fuel")}"""

_CORRECTED_BILLS = bill_totals_sql(
    bill_lines_sql(price_settled_sql(SETTLED_READINGS, "new_"), "new_"), "%Y-%m-%d"
)

REBILL_CORRECTED_HISTORY = f"""
    WITH {NEW_PRICES}
    SELECT account_id, period,
           CASE WHEN o.cost IS NULL THEN 'added' WHEN n.cost IS NULL THEN 'removed' ELSE 'changed' END AS outcome,
           o.kwh_total AS old_kwh, n.kwh_total AS new_kwh, o.kwh_offpeak AS old_offpeak, n.kwh_offpeak AS new_offpeak,
           o.cost AS old_cost, n.cost AS new_cost,
           (coalesce(n.cost, 0) - coalesce(o.cost, 0))::DECIMAL(26,6) AS adjustment
    FROM ({BILLING_DAY}) o FULL JOIN ({_CORRECTED_BILLS}) n USING (account_id, period) WHERE o IS DISTINCT FROM n"""

RETIRE_OVERTAKEN_READINGS = f"""
    WITH stored AS MATERIALIZED ({STREAM_USAGE_IMPORT}), shared AS (
        SELECT {SUPPLY}, p.interval_start, p.interval_end,
               greatest(p.interval_start, s.interval_start) AS span_start,
               least(p.interval_end, s.interval_end) AS span_end
        FROM stored p JOIN stored s USING ({SUPPLY})
        WHERE p.feed = 'provisional' AND s.feed = 'settled'
          AND s.interval_start < p.interval_end AND p.interval_start < s.interval_end
    )
    SELECT {READING_KEY}, consumption, coalesce(sum(span_end - span_start), 0)::BIGINT AS covered_seconds,
           covered_seconds = interval_end - interval_start AS retired,
           if(retired, reduced_price_inc_vat, 0)::DECIMAL(16,4) AS credit_pence
    FROM stored LEFT JOIN ({merge_spans_sql("shared", READING_KEY)}) USING ({READING_KEY}) WHERE feed = 'provisional'
    GROUP BY {READING_KEY}, consumption, reduced_price_inc_vat"""
