"""DuckDB SQL equivalents of the queries in ``tariffs``."""

from tallywatt.plans.fragments_sql import PRODUCT, london_time_sql
from tallywatt.plans.inputs import AS_OF
from tallywatt.plans.tariffs import BILLING_START

_REGISTERS = (
    "unnest(CASE WHEN tariff LIKE 'E-2R%' THEN ['day', 'night'] ELSE ['standard'] END)"
)


def agreements_with_fuel_sql(agreements: str) -> str:
    """Build SQL that selects agreements with an ``E-`` or ``G-`` tariff prefix and derives their ``fuel``."""
    return f"""
        SELECT *, CASE WHEN tariff LIKE 'E-%' THEN 'electricity' ELSE 'gas' END AS fuel
        FROM {agreements} WHERE tariff LIKE 'E-%' OR tariff LIKE 'G-%'"""


def current_agreements_sql(agreements: str, now: int = AS_OF) -> str:
    """Build SQL that selects the current agreement for each account and fuel."""
    return f"""
        SELECT account_id, fuel, tariff, valid_from, valid_to FROM ({agreements_with_fuel_sql(agreements)})
        WHERE {now} BETWEEN valid_from AND valid_to
        QUALIFY row_number() OVER (PARTITION BY account_id, fuel ORDER BY valid_from DESC, valid_to, tariff) = 1"""


CURRENT_TARIFF = current_agreements_sql("agreements")

SUPPLY_START = """
    SELECT account_id, min(valid_from) AS supply_start, count(DISTINCT tariff) AS tariffs_held
    FROM agreements GROUP BY account_id"""

TARIFF_RATE_SERIES = f"""
    SELECT tariff, {_REGISTERS} AS rate_type,
           CASE left(tariff, 1) WHEN 'E' THEN 'electricity' WHEN 'G' THEN 'gas' END AS fuel, {PRODUCT} AS product,
           count(DISTINCT account_id) AS accounts, max(valid_to) AS last_valid_to
    FROM agreements GROUP BY tariff"""

AGREEMENT_TIMELINE = f"""
    WITH held AS ({agreements_with_fuel_sql("agreements")}), edges AS (
        SELECT DISTINCT account_id, fuel, unnest([valid_from, valid_to]) AS edge FROM held
    ), pieces AS (
        SELECT *, lead(edge) OVER (PARTITION BY account_id, fuel ORDER BY edge) AS next_edge FROM edges
    ), won AS (
        SELECT account_id, fuel, edge, next_edge, first(tariff ORDER BY valid_from DESC, valid_to, tariff) AS tariff
        FROM pieces JOIN held USING (account_id, fuel) WHERE valid_from <= edge AND edge < valid_to
        GROUP BY account_id, fuel, edge, next_edge
    ), runs AS (
        SELECT *, next_edge - sum(next_edge - edge) OVER (PARTITION BY account_id, fuel, tariff ORDER BY edge) AS run
        FROM won
    ), spans AS (
        SELECT account_id, fuel, min(edge) AS span_start, max(next_edge) AS span_end, tariff
        FROM runs GROUP BY account_id, fuel, tariff, run
    )
    SELECT *, span_start - lag(span_end) OVER (PARTITION BY account_id, fuel ORDER BY span_start) AS gap_before
    FROM spans"""

TARIFF_SWITCHES = f"""
    WITH pairs AS (
        SELECT *, {PRODUCT} AS to_product, lag({PRODUCT}) OVER held AS from_product,
               lag(tariff) OVER held AS from_tariff, lag(span_end - span_start) OVER held AS seconds
        FROM ({AGREEMENT_TIMELINE}) WINDOW held AS (PARTITION BY account_id, fuel ORDER BY span_start)
    )
    SELECT fuel, strftime({london_time_sql("span_start")}, '%Y-%m') AS period, from_product, to_product,
           count(*) AS switches, count(DISTINCT account_id) AS accounts, sum(seconds)::BIGINT AS seconds_held
    FROM pairs WHERE from_tariff <> tariff GROUP BY ALL"""

RATE_COVERAGE_GAPS = f"""
    WITH needed AS (
        SELECT account_id, fuel, tariff, {_REGISTERS} AS rate_type,
               greatest(span_start, {BILLING_START}) AS cut_start, least(span_end, {AS_OF}) AS cut_end
        FROM ({AGREEMENT_TIMELINE}) WHERE cut_start < cut_end
    ), covers AS (
        SELECT needed.*, valid_from, valid_to FROM needed JOIN unit_rates USING (tariff, rate_type)
        WHERE valid_from < valid_to AND valid_from < cut_end AND valid_to > cut_start
        UNION ALL SELECT *, cut_end, cut_end FROM needed
    )
    SELECT account_id, fuel, rate_type,
           coalesce(max(valid_to) OVER (PARTITION BY account_id, fuel, rate_type, cut_start ORDER BY valid_from
                                        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), cut_start) AS gap_start,
           valid_from AS gap_end, tariff
    FROM covers QUALIFY gap_start < gap_end"""

RATES_TO_FETCH = f"""
    WITH marked AS (
        SELECT *, gap_start > max(gap_end) OVER (
            PARTITION BY tariff, rate_type ORDER BY gap_start ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS apart
        FROM ({RATE_COVERAGE_GAPS})
    ), numbered AS (
        SELECT *, count(*) FILTER (apart) OVER (PARTITION BY tariff, rate_type ORDER BY gap_start) AS run FROM marked
    )
    SELECT tariff, rate_type, min(gap_start) AS fetch_from, max(gap_end) AS fetch_to, count(*) AS account_gaps,
           sum(gap_end - gap_start)::BIGINT AS account_seconds
    FROM numbered GROUP BY tariff, rate_type, run"""
