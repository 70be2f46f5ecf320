"""The table store: the root directory of all tables that the jobs maintain, and their table specs."""

from dataclasses import dataclass, replace

from pyspark.sql import SparkSession

from tallywatt.schemas import (
    AGREEMENT_KEY,
    BILLED_KWH_SUM_DECIMAL,
    INPUT_SCHEMAS,
    KWH_DECIMAL,
    LINEAGE_COLUMNS,
    PENCE_DECIMAL,
    POUNDS_SUM_DECIMAL,
    RATE_DECIMAL,
    RATE_KEY,
    READING_KEY,
    SUPPLY_KEY,
)
from tallywatt.sources.landed import REQUEST_COLUMNS
from tallywatt.sources.table import TableSpec, Table

SUPPLY_SCHEMA = "account_id bigint, fuel string, meter_point string"
READING_KEY_SCHEMA = f"{SUPPLY_SCHEMA}, interval_start bigint, interval_end bigint"

TARIFF = TableSpec("tariff", INPUT_SCHEMAS["agreements"], AGREEMENT_KEY)
SAVING_SESSION = TableSpec(
    "saving_session", INPUT_SCHEMAS["saving_sessions"], ("session_id",)
)

# Imported rows record their doc_id so that a late-arriving older document can't overwrite them.
PRICE = TableSpec(
    "price",
    f"{INPUT_SCHEMAS['unit_rates']}, doc_id bigint",
    RATE_KEY,
    optional=("doc_id",),
)
REDUCED_RATES = TableSpec(
    "reduced_rates",
    f"{INPUT_SCHEMAS['reduced_rates']}, doc_id bigint",
    ("valid_from",),
    optional=("doc_id",),
)

# A reading has either an ingest_seq or a doc_id. Historical readings priced in bulk have no arrived_at.
_LINEAGE_SCHEMA = "ingest_seq bigint, doc_id bigint, arrived_at timestamp"
USAGE = TableSpec(
    "usage",
    f"""{READING_KEY_SCHEMA}, consumption {KWH_DECIMAL}, meter string, tariff string,
        rate_exc_vat {RATE_DECIMAL}, rate_inc_vat {RATE_DECIMAL}, price_exc_vat {PENCE_DECIMAL}, price_inc_vat {PENCE_DECIMAL},
        reduced_rate_exc_vat {RATE_DECIMAL}, reduced_rate_inc_vat {RATE_DECIMAL},
        reduced_price_exc_vat {PENCE_DECIMAL}, reduced_price_inc_vat {PENCE_DECIMAL}, feed string, {_LINEAGE_SCHEMA}""",
    READING_KEY,
    time="interval_start",
    optional=LINEAGE_COLUMNS,
    series=SUPPLY_KEY,
)
RETIRED_USAGE = replace(USAGE, name="archive/retired_usage")
DROPPED_USAGE = replace(
    USAGE, name="archive/dropped_usage", key=(*READING_KEY, "tariff")
)
SETTLED_WATERMARKS = TableSpec(
    "ledgers/settled_marks", f"{SUPPLY_SCHEMA}, last_settled_end bigint", SUPPLY_KEY
)

BILL_SCHEMA = f"""
    account_id bigint, period string, kwh_total {BILLED_KWH_SUM_DECIMAL}, kwh_peak {BILLED_KWH_SUM_DECIMAL},
    kwh_offpeak {BILLED_KWH_SUM_DECIMAL}, percent_offpeak decimal(20,1), cost {POUNDS_SUM_DECIMAL}, ppkwh decimal(20,2),
    tariffs string"""
BILL_DAY_EXPR = "unix_date(date(period)) * 86400L"
DAILY_BILLS = TableSpec(
    "daily_bills",
    f"{BILL_SCHEMA}, provisional_kwh {BILLED_KWH_SUM_DECIMAL}",
    ("account_id", "period"),
    time=BILL_DAY_EXPR,
)

BILL_ADJUSTMENTS = TableSpec(
    "bill_adjustments",
    f"""correction bigint, account_id bigint, period string, outcome string,
        old_kwh {BILLED_KWH_SUM_DECIMAL}, new_kwh {BILLED_KWH_SUM_DECIMAL}, old_offpeak {BILLED_KWH_SUM_DECIMAL}, new_offpeak {BILLED_KWH_SUM_DECIMAL},
        old_cost {POUNDS_SUM_DECIMAL}, new_cost {POUNDS_SUM_DECIMAL}, adjustment {POUNDS_SUM_DECIMAL}""",
    ("correction", "account_id", "period"),
    time=BILL_DAY_EXPR,
)

UNREADABLE_DOCUMENTS = TableSpec(
    "quarantine/unreadable_documents",
    f"""source string, doc_id bigint, reason string,
        {", ".join(f"{name} {data_type}" for name, data_type in REQUEST_COLUMNS.items())}, fetched_at timestamp, body string""",
    ("source", "doc_id"),
    time="unix_seconds(fetched_at)",
)
REJECTED_ENTRIES = TableSpec(
    "quarantine/refused_entries",
    "source string, doc_id bigint, entry_no int, reason string, fetched_at timestamp, entry string",
    ("source", "doc_id", "entry_no"),
    time="unix_seconds(fetched_at)",
)
REJECTED_READINGS = TableSpec(
    "quarantine/rejected_readings",
    f"{INPUT_SCHEMAS['meter_readings']}, reason string",
    ("ingest_seq",),
    time="unix_seconds(received_at)",
)
UNPRICED_READINGS = TableSpec(
    "quarantine/unpriced_readings",
    f"""{READING_KEY_SCHEMA}, meter string, consumption {KWH_DECIMAL}, tariff string, rate_type string, reason string,
        {_LINEAGE_SCHEMA}""",
    READING_KEY,
    time="interval_start",
    optional=LINEAGE_COLUMNS,
)
REJECTED_AT_LOAD = TableSpec(
    "quarantine/rejected_at_load",
    "table_name string, reason string, source_row string",
    (),
)


@dataclass(frozen=True)
class TableStore:
    """Tables under one root path. ``store[spec]`` returns the table in the subdirectory named after the spec.

    Partitions of new tables span ``partition_days`` days. An upsert rewrites the partitions it changes, so daily
    partitions suit an incrementally updated store, and longer ones suit a small store that is written once.
    """

    spark: SparkSession
    path: str
    partition_days: int = 1

    def __getitem__(self, spec: TableSpec) -> Table:
        return Table(self.spark, f"{self.path}/{spec.name}", spec, self.partition_days)
