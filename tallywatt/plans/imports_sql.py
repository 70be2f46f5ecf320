"""DuckDB SQL equivalents of the ``imports`` queries."""

from tallywatt.plans.billing_sql import bill_lines_sql, bill_totals_sql
from tallywatt.plans.feeds_sql import (
    READ_ACCOUNT_AGREEMENTS,
    READ_CHEAP_SLOTS,
    READ_CONSUMPTION_PAGES,
    READ_PROVISIONAL_READINGS,
    READ_RATE_PAGES,
    iso_to_epoch_sql,
)
from tallywatt.plans.fragments_sql import READING_KEY
from tallywatt.plans.pricing_sql import (
    PRICE_SETTLED_READINGS,
    UNPRICED_READINGS,
    USAGE_SELECT_LIST,
    filter_after_settled_sql,
    price_provisional_sql,
    price_settled_sql,
    with_tariff_sql,
)
from tallywatt.plans.readings_sql import SETTLED_READINGS

_AGREEMENT_KEY = "account_id, tariff, valid_from, valid_to"
_RATE_KEY = "tariff, rate_type, valid_from, valid_to"


def _latest_entries_sql(entries: str, key: str) -> str:
    return f"FROM ({entries}) QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY doc_id DESC, entry_no DESC) = 1"


def _uint32_bounds_sql(start: str, end: str) -> str:
    return f"{start} BETWEEN 0 AND 4294967295 AND {end} BETWEEN 0 AND 4294967295"


def _load_stats_sql(table: str, source: str, key: str, valid_condition: str) -> str:
    return f"""
        SELECT '{table}' AS table_name, count(*) AS rows_read, count(*) FILTER (fine IS NOT TRUE) AS rows_rejected,
               count(*) FILTER (fine) - count(DISTINCT ({key})) FILTER (fine) AS rows_replaced,
               count(DISTINCT ({key})) FILTER (fine) AS rows_stored
        FROM (SELECT *, {valid_condition} AS fine FROM {source})"""


_VALIDITY_RANGE_CHECK = _uint32_bounds_sql("valid_from", "valid_to")
_COMMENT_LENGTH_CHECK = "coalesce(length(comment), 0) <= 128"

CREATE_TABLES = " UNION ALL ".join(
    [
        _load_stats_sql(
            "tariff",
            "agreements",
            _AGREEMENT_KEY,
            f"{_VALIDITY_RANGE_CHECK} AND length(tariff) <= 128",
        ),
        _load_stats_sql(
            "price",
            "unit_rates",
            _RATE_KEY,
            f"{_VALIDITY_RANGE_CHECK} AND length(tariff) <= 128 AND {_COMMENT_LENGTH_CHECK} AND rate_type IN ('day', 'night', 'standard')",
        ),
        _load_stats_sql(
            "reduced_rates",
            "reduced_rates",
            "valid_from",
            f"{_VALIDITY_RANGE_CHECK} AND {_COMMENT_LENGTH_CHECK}",
        ),
        _load_stats_sql(
            "saving_session",
            "saving_sessions",
            "session_id",
            "TRY_CAST(start_at AS INT) IS NOT NULL AND TRY_CAST(end_at AS INT) IS NOT NULL AND length(code) <= 50",
        ),
        _load_stats_sql(
            "usage",
            "meter_readings",
            READING_KEY,
            f"""{_uint32_bounds_sql("interval_start", "interval_end")} AND consumption IS NOT NULL
                AND fuel IN ('electricity', 'gas') AND length(meter) <= 128""",
        ),
    ]
)

UPSERT_AGREEMENTS = f"""
    WITH parsed AS (
        SELECT account_id, tariff_code AS tariff, {iso_to_epoch_sql("a.valid_from")} AS valid_from,
               CASE WHEN coalesce(a.valid_to, '') = '' THEN 2147483647 ELSE {iso_to_epoch_sql("a.valid_to")} END AS valid_to
        FROM ({READ_ACCOUNT_AGREEMENTS}) a
    ), landed AS (
        SELECT DISTINCT *, 10::DECIMAL(8,4) AS offpeak_threshold
        FROM parsed WHERE tariff IS NOT NULL AND valid_from <> valid_to
    )
    FROM landed UNION ALL FROM agreements ANTI JOIN landed USING ({_AGREEMENT_KEY})"""

UPSERT_UNIT_RATES = f"""
    WITH landed AS (
        SELECT {_RATE_KEY}, value_exc_vat, value_inc_vat, NULL::VARCHAR AS comment
        {_latest_entries_sql(READ_RATE_PAGES, _RATE_KEY)}
    )
    FROM landed UNION ALL FROM unit_rates ANTI JOIN landed USING ({_RATE_KEY})"""

_PROMOTION_SLOTS = f"SELECT *, unnest(range(start_at, end_at - 1799, 1800)) AS valid_from FROM ({READ_CHEAP_SLOTS})"

UPSERT_REDUCED_RATES = f"""
    WITH landed AS (
        SELECT valid_from, valid_from + 1800 AS valid_to, price_exc_vat AS value_exc_vat,
               price_inc_vat AS value_inc_vat, reason AS comment
        {_latest_entries_sql(_PROMOTION_SLOTS, "valid_from")}
    )
    FROM landed UNION ALL FROM reduced_rates
    WHERE valid_from NOT IN (SELECT valid_from FROM landed) AND valid_to NOT IN (SELECT valid_to FROM landed)"""

NEW_PRICES = f"""
    new_agreements AS ({UPSERT_AGREEMENTS}),
    new_unit_rates AS ({UPSERT_UNIT_RATES}),
    new_reduced_rates AS ({UPSERT_REDUCED_RATES})"""

LANDED_READINGS = _latest_entries_sql(READ_CONSUMPTION_PAGES, READING_KEY)

_IMPORTED_USAGE = f"""
    SELECT {USAGE_SELECT_LIST} FROM ({price_settled_sql(LANDED_READINGS, "new_")}) WHERE fuel IN ('electricity', 'gas')"""

IMPORT_SUPPLIER_FEED = f"WITH {NEW_PRICES} {_IMPORTED_USAGE}"

_MERGE_CTES = f"""
    {NEW_PRICES}, history AS ({PRICE_SETTLED_READINGS}), batch AS ({_IMPORTED_USAGE}), merged AS (
        SELECT b.*, CASE WHEN h.meter IS NULL THEN 'inserted' WHEN h = b THEN 'unchanged' ELSE 'updated' END AS outcome
        FROM batch b LEFT JOIN history h USING ({READING_KEY})
        UNION ALL SELECT *, 'kept' FROM history ANTI JOIN batch USING ({READING_KEY})
    )"""

UPSERT_USAGE = f"WITH {_MERGE_CTES} FROM merged"

LANDED_PROVISIONAL = _latest_entries_sql(READ_PROVISIONAL_READINGS, READING_KEY)

IMPORT_FAST_FEED = f"""
    SELECT {USAGE_SELECT_LIST} FROM ({price_provisional_sql(filter_after_settled_sql(LANDED_PROVISIONAL, PRICE_SETTLED_READINGS))})"""

_BOTH_FEEDS = f"""
    SELECT {USAGE_SELECT_LIST}, false AS provisional FROM merged
    UNION ALL
    SELECT {USAGE_SELECT_LIST}, true FROM ({price_provisional_sql(filter_after_settled_sql(LANDED_PROVISIONAL, "FROM merged"), "new_")})"""

PROVISIONAL_KWH = "coalesce(sum(l.kwh_total) FILTER (provisional), 0)::DECIMAL(22,3) AS provisional_kwh"

REFRESH_DAILY_BILLS = f"""
    WITH {_MERGE_CTES} {bill_totals_sql(bill_lines_sql(_BOTH_FEEDS, "new_", more="provisional"), "%Y-%m-%d", PROVISIONAL_KWH)}"""

REPRICE_AFTER_RATE_CHANGES = f"""
    WITH {NEW_PRICES}
    SELECT {READING_KEY}, consumption, o.tariff AS old_tariff, n.tariff AS new_tariff,
           o.reduced_price_inc_vat AS old_pence, n.reduced_price_inc_vat AS new_pence,
           (coalesce(new_pence, 0) - coalesce(old_pence, 0))::DECIMAL(26,4) AS adjustment_pence
    FROM ({PRICE_SETTLED_READINGS}) o FULL JOIN ({price_settled_sql(SETTLED_READINGS, "new_")}) n
    USING ({READING_KEY}, consumption)
    WHERE old_tariff IS DISTINCT FROM new_tariff OR old_pence IS DISTINCT FROM new_pence"""

RETRY_UNPRICED = f"""
    WITH {NEW_PRICES},
    held AS (SELECT {READING_KEY}, meter, consumption, reason AS old_reason FROM ({UNPRICED_READINGS})),
    moved AS (SELECT {USAGE_SELECT_LIST}, old_reason, 'priced' AS outcome FROM ({price_settled_sql("FROM held", "new_")}))
    FROM moved UNION ALL BY NAME
    SELECT *, CASE WHEN tariff IS NULL THEN 'no_tariff' ELSE 'no_price' END AS outcome
    FROM ({with_tariff_sql(f"FROM held ANTI JOIN moved USING ({READING_KEY})", "new_")})"""
