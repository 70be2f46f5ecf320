"""DuckDB SQL equivalents of the ``pricing`` queries, using plain range joins that rank every match."""

from tallywatt.plans.fragments_sql import (
    READING_KEY,
    SUPPLY,
    merge_spans_sql,
    price,
    ratio_sql,
    utc_time_sql,
)
from tallywatt.plans.inputs import AS_OF
from tallywatt.plans.pricing import STATUS_TIMES
from tallywatt.plans.readings_sql import (
    LATEST_READINGS,
    PROVISIONAL_READINGS,
    SETTLED_READINGS,
    TIMED_SAMPLES,
)
from tallywatt.plans.tariffs_sql import current_agreements_sql, agreements_with_fuel_sql
from tallywatt.schemas import USAGE_COLUMNS

USAGE_SELECT_LIST = ", ".join(USAGE_COLUMNS)

_RATES = (
    "rate_exc_vat",
    "rate_inc_vat",
    "reduced_rate_exc_vat",
    "reduced_rate_inc_vat",
)
_CONTAINS_INTERVAL = "d.valid_from <= f.interval_start AND d.valid_to >= f.interval_end"
_CONTAINS_INSTANT = "d.valid_from <= f.instant AND f.instant < d.valid_to"


def join_best_match_sql(
    facts: str, dimension: str, on: str, columns: str, tie: str = "d.valid_to"
) -> str:
    """Left join each fact row ``f`` to its best-matching dimension row ``d`` and add ``columns``.

    Matches are ranked by latest ``valid_from``, then earliest ``valid_to``, then the ``tie`` expression.
    """
    return f"""
        SELECT f.* EXCLUDE (fact_no), {columns}
        FROM (SELECT *, row_number() OVER () AS fact_no FROM ({facts})) f LEFT JOIN {dimension} d ON {on}
        QUALIFY row_number() OVER (PARTITION BY fact_no ORDER BY d.valid_from DESC, d.valid_to, {tie}) = 1"""


def with_tariff_sql(readings: str, prefix: str = "") -> str:
    """Add the tariff covering each reading's interval. ``prefix`` selects another version of the dimension tables."""
    on = f"d.account_id = f.account_id AND left(d.tariff, 1) = upper(left(f.fuel, 1)) AND {_CONTAINS_INTERVAL}"
    return join_best_match_sql(
        readings, f"{prefix}agreements", on, "d.tariff", tie="d.tariff"
    )


def with_threshold_sql(usage: str, prefix: str = "") -> str:
    """Add the off-peak threshold for each row's tariff."""
    on = f"d.account_id = f.account_id AND d.tariff = f.tariff AND {_CONTAINS_INTERVAL}"
    return join_best_match_sql(usage, f"{prefix}agreements", on, "d.offpeak_threshold")


def _with_rates_sql(
    facts: str,
    is_night: str,
    range_condition: str,
    is_promotion_eligible: str,
    prefix: str,
) -> str:
    with_rate_type = f"""
        SELECT *, CASE WHEN tariff NOT LIKE 'E-2R%' THEN 'standard' WHEN tariff IS NULL THEN NULL
                       WHEN {is_night} THEN 'night' ELSE 'day' END AS rate_type
        FROM ({facts})"""
    with_rates = join_best_match_sql(
        with_rate_type,
        f"{prefix}unit_rates",
        f"d.tariff = f.tariff AND d.rate_type = f.rate_type AND {range_condition}",
        "d.value_exc_vat AS rate_exc_vat, d.value_inc_vat AS rate_inc_vat",
    )
    has_promotion = f"{is_promotion_eligible} AND rate_inc_vat IS NOT NULL AND d.valid_from IS NOT NULL"
    reduced_rate_columns = f"""
        CASE WHEN {has_promotion} THEN d.value_exc_vat ELSE rate_exc_vat END AS reduced_rate_exc_vat,
        CASE WHEN {has_promotion} THEN d.value_inc_vat ELSE rate_inc_vat END AS reduced_rate_inc_vat,
        CASE WHEN {has_promotion} THEN d.comment WHEN fuel = 'gas' AND rate_inc_vat IS NOT NULL THEN '' END AS comment"""
    return join_best_match_sql(
        with_rates, f"{prefix}reduced_rates", range_condition, reduced_rate_columns
    )


def with_interval_rates_sql(readings: str, prefix: str = "") -> str:
    """Add the rate type and the rates covering each reading's interval."""
    return _with_rates_sql(
        readings,
        "interval_start % 86400 BETWEEN 1800 AND 25200",
        _CONTAINS_INTERVAL,
        "true",
        prefix,
    )


def price_settled_sql(readings: str, prefix: str = "") -> str:
    """Price the readings, dropping those without a tariff or a rate."""
    price_columns = ", ".join(
        f"{price(rate)} AS {rate.replace('rate', 'price')}" for rate in _RATES
    )
    with_rates = with_interval_rates_sql(with_tariff_sql(readings, prefix), prefix)
    return (
        f"SELECT *, {price_columns} FROM ({with_rates}) WHERE rate_inc_vat IS NOT NULL"
    )


def _with_instant_rates_sql(facts: str, prefix: str = "") -> str:
    on = f"d.account_id = f.account_id AND d.fuel = f.fuel AND {_CONTAINS_INSTANT}"
    with_tariff = join_best_match_sql(
        facts,
        f"({agreements_with_fuel_sql(f'{prefix}agreements')})",
        on,
        "d.tariff",
        tie="d.tariff",
    )
    is_night = "instant % 86400 >= 1800 AND instant % 86400 < 27000"
    return _with_rates_sql(
        with_tariff, is_night, _CONTAINS_INSTANT, "fuel = 'electricity'", prefix
    )


def price_provisional_sql(readings: str, prefix: str = "", now: int = AS_OF) -> str:
    """Price every reading at the rates in effect at its start, and label it with the tariff current at ``now``."""
    price_columns = ", ".join(
        f"coalesce({price(rate)}, 0) AS {rate.replace('rate', 'price')}"
        for rate in _RATES
    )
    return f"""
        SELECT r.* EXCLUDE (tariff), coalesce(c.tariff, '') AS tariff, {price_columns}
        FROM ({_with_instant_rates_sql(f"SELECT *, interval_start AS instant FROM ({readings})", prefix)}) r
        LEFT JOIN ({current_agreements_sql(f"{prefix}agreements", now)}) c USING (account_id, fuel)"""


def filter_after_settled_sql(provisional: str, settled: str, now: int = AS_OF) -> str:
    """Select the provisional readings that start between their supply's high-water mark and ``now``.

    The high-water mark is the latest settled ``interval_end``, or nine days before ``now`` if there is none.
    """
    return f"""
        SELECT p.* FROM ({provisional}) p
        LEFT JOIN (SELECT {SUPPLY}, max(interval_end) AS mark FROM ({settled}) GROUP BY ALL) USING ({SUPPLY})
        WHERE coalesce(mark, {now // 60 * 60} - 777600) <= interval_start AND interval_start < {now // 60 * 60}"""


PRICE_SETTLED_READINGS = (
    f"SELECT {USAGE_SELECT_LIST} FROM ({price_settled_sql(SETTLED_READINGS)})"
)

ARCHIVED_USAGE = PRICE_SETTLED_READINGS

RATES_IN_FORCE = f"""
    WITH pieces AS (
        SELECT *, lead(span_start) OVER (PARTITION BY tariff, rate_type ORDER BY span_start) AS span_end
        FROM (SELECT DISTINCT tariff, rate_type, unnest([valid_from, valid_to]) AS span_start FROM unit_rates)
    ), won AS (
        SELECT pieces.*, value_exc_vat AS rate_exc_vat, value_inc_vat AS rate_inc_vat
        FROM pieces JOIN unit_rates USING (tariff, rate_type) WHERE valid_from <= span_start AND span_start < valid_to
        QUALIFY row_number() OVER (PARTITION BY tariff, rate_type, span_start ORDER BY valid_from DESC, valid_to) = 1
    ) {merge_spans_sql("won", "tariff, rate_type, rate_exc_vat, rate_inc_vat")}"""

UNPRICED_READINGS = f"""
    SELECT {READING_KEY}, meter, consumption, tariff, rate_type,
           CASE WHEN tariff IS NULL THEN 'no_tariff' ELSE 'no_price' END AS reason
    FROM ({with_interval_rates_sql(with_tariff_sql(SETTLED_READINGS))}) WHERE rate_inc_vat IS NULL"""

BACKFILL_WINDOW = f"""
    SELECT {SUPPLY}, max(interval_end) AS last_settled_end,
           coalesce(max(interval_end), {AS_OF} - 777600) AS from_at, {AS_OF}::BIGINT AS to_at
    FROM (SELECT DISTINCT {SUPPLY} FROM ({LATEST_READINGS})) LEFT JOIN ({PRICE_SETTLED_READINGS}) USING ({SUPPLY})
    GROUP BY {SUPPLY}"""

PRICE_PROVISIONAL_READINGS = f"""
    SELECT {USAGE_SELECT_LIST} FROM ({price_provisional_sql(filter_after_settled_sql(PROVISIONAL_READINGS, PRICE_SETTLED_READINGS))})"""

RECONCILE_USAGE = f"""
    SELECT *, 'settled' AS feed FROM ({PRICE_SETTLED_READINGS})
    UNION ALL SELECT *, 'provisional' FROM ({PRICE_PROVISIONAL_READINGS})"""


def _supply_status_sql(now: int, zone: str) -> str:
    def format_local_time(epoch_seconds: str | int, fmt: str) -> str:
        return f"strftime(timezone('{zone}', to_timestamp({epoch_seconds})), '{fmt}')"

    to_at = now // 60 * 60
    timestamp_format = "%Y-%m-%dT%H:%M:%S"
    provisional = price_provisional_sql(
        filter_after_settled_sql(PROVISIONAL_READINGS, "FROM settled", now), now=now
    )
    return f"""(
        WITH meter_readings AS (FROM main.meter_readings WHERE epoch(received_at) < {now}),
        settled AS ({PRICE_SETTLED_READINGS}), windows AS (
            SELECT {SUPPLY}, coalesce(max(interval_end), {to_at} - 777600) AS from_at
            FROM (SELECT DISTINCT {SUPPLY} FROM ({LATEST_READINGS})) LEFT JOIN settled USING ({SUPPLY}) GROUP BY ALL
        ), this_month AS (
            FROM (SELECT *, false AS provisional FROM settled UNION ALL SELECT {USAGE_SELECT_LIST}, true FROM ({provisional}))
            WHERE {format_local_time("interval_start", "%Y-%m")} = {format_local_time(now, "%Y-%m")}
        )
        SELECT {now}::BIGINT AS as_of, '{zone}' AS zone, {SUPPLY}, c.tariff,
               {format_local_time("from_at", timestamp_format)} AS fill_from, {format_local_time(to_at, timestamp_format)} AS fill_to,
               coalesce(sum(consumption), 0)::DECIMAL(22,4) AS month_consumption,
               coalesce(sum(reduced_price_inc_vat), 0)::DECIMAL(26,4) AS month_pence,
               coalesce(sum(reduced_price_inc_vat) FILTER (provisional), 0)::DECIMAL(26,4) AS provisional_pence
        FROM windows LEFT JOIN this_month USING ({SUPPLY})
        LEFT JOIN ({current_agreements_sql("agreements", now)}) c USING (account_id, fuel) GROUP BY ALL)"""


SUPPLY_STATUS = " UNION ALL ".join(_supply_status_sql(*args) for args in STATUS_TIMES)

_RATED_SAMPLES = f"""
    SELECT sample_id, account_id, instant, tariff, {", ".join(_RATES)}, comment
    FROM ({_with_instant_rates_sql(TIMED_SAMPLES)})"""
ELECTRICITY_PRICE_AT = f"{_RATED_SAMPLES} WHERE fuel = 'electricity'"
GAS_PRICE_AT = f"{_RATED_SAMPLES} WHERE fuel = 'gas'"

REGISTER_CONSUMPTION = f"""
    WITH tried AS (
        SELECT account_id, consumption, interval_start % 86400 AS t, unnest([
            {{'night_window': '00:30-07:30', 's': 1800, 'e': 25200}},
            {{'night_window': '22:30-04:30', 's': 81000, 'e': 14400}},
            {{'night_window': '00:30-01:00', 's': 1800, 'e': 1800}}], recursive := true)
        FROM ({with_tariff_sql(SETTLED_READINGS)}) WHERE tariff LIKE 'E-2R%'
    )
    SELECT account_id, night_window,
           CASE WHEN s < e AND t BETWEEN s AND e OR s > e AND (t >= s OR t <= e)
                THEN 'night' ELSE 'day' END AS rate_type,
           count(*) AS readings, sum(consumption)::DECIMAL(22,4) AS kwh
    FROM tried GROUP BY ALL"""

CHEAPEST_DAILY_WINDOW = f"""
    WITH used AS (
        SELECT account_id, meter_point, {utc_time_sql("interval_start")}::DATE AS usage_date, interval_start, consumption,
               reduced_rate_inc_vat AS rate,
               sum(consumption) OVER (PARTITION BY account_id, meter_point, interval_start // 86400) AS day_kwh
        FROM ({PRICE_SETTLED_READINGS})
        WHERE fuel = 'electricity' AND interval_end - interval_start = 1800 AND interval_start % 1800 = 0
    ), candidates AS (
        SELECT account_id, meter_point, usage_date, a.interval_start AS window_start, a.day_kwh,
               sum(b.rate) AS rate_sum, sum(b.consumption) AS window_kwh
        FROM used a JOIN used b USING (account_id, meter_point, usage_date)
        WHERE b.interval_start BETWEEN a.interval_start AND a.interval_start + 9000 GROUP BY ALL HAVING count(*) = 6
    )
    SELECT account_id, meter_point, usage_date, window_start, {ratio_sql("rate_sum", "6", 4, 8)} AS mean_rate,
           window_kwh::DECIMAL(22,4) AS window_kwh, day_kwh::DECIMAL(22,4) AS day_kwh
    FROM candidates
    QUALIFY row_number() OVER (PARTITION BY account_id, meter_point, usage_date ORDER BY rate_sum, window_start) = 1"""
