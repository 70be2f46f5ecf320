"""Key columns, sentinel values and the declared schema of every input table.

Times are UTC epoch seconds, rates are in pence per kWh, prices are in pence and costs are in pounds.
"""

# Sentinel values for open-ended periods.
OPEN_START_EPOCH = 0
OPEN_END_EPOCH = 2147483647

ELECTRICITY = "electricity"
GAS = "gas"
FUELS = (ELECTRICITY, GAS)

# The registers that a unit rate can belong to.
DAY_REGISTER = "day"
NIGHT_REGISTER = "night"
STANDARD_REGISTER = "standard"
REGISTERS = (DAY_REGISTER, NIGHT_REGISTER, STANDARD_REGISTER)

# Settled readings arrive from the supplier days later. Provisional readings come from the fast feed and
# use a sentinel value instead of a meter serial number.
SETTLED = "settled"
PROVISIONAL = "provisional"
FAST_FEED_METER = "fast-feed"

SUPPLY_KEY = ("account_id", "fuel", "meter_point")
METER_POINT_KEY = ("account_id", "meter_point")
INTERVAL_COLUMNS = ("interval_start", "interval_end")
READING_KEY = (*SUPPLY_KEY, *INTERVAL_COLUMNS)
AGREEMENT_KEY = ("account_id", "tariff", "valid_from", "valid_to")
RATE_SERIES_KEY = ("tariff", "rate_type")
RATE_KEY = (*RATE_SERIES_KEY, "valid_from", "valid_to")

# Deduplication order for landed entries with the same key: the entry that sorts last is the latest.
ENTRY_ORDER = ("doc_id", "entry_no")

# Deduplication order for usage rows: "settled" sorts after "provisional", and the later delivery breaks ties.
USAGE_ORDER = ("feed", "ingest_seq")

# Lineage of a stored reading: its ingest sequence number or source document, and its arrival time.
LINEAGE_COLUMNS = ("ingest_seq", "doc_id", "arrived_at")

RATE_COLUMNS = (
    "rate_exc_vat",
    "rate_inc_vat",
    "reduced_rate_exc_vat",
    "reduced_rate_inc_vat",
)
USAGE_COLUMNS = (
    *READING_KEY,
    "consumption",
    "meter",
    "tariff",
    "rate_exc_vat",
    "rate_inc_vat",
    "price_exc_vat",
    "price_inc_vat",
    "reduced_rate_exc_vat",
    "reduced_rate_inc_vat",
    "reduced_price_exc_vat",
    "reduced_price_inc_vat",
)

RATE_DECIMAL = "decimal(8,4)"
KWH_DECIMAL = "decimal(12,4)"
KWH_SUM_DECIMAL = "decimal(22,4)"
PENCE_DECIMAL = "decimal(16,4)"
PENCE_SUM_DECIMAL = "decimal(26,4)"
BILLED_KWH_DECIMAL = "decimal(12,3)"
BILLED_KWH_SUM_DECIMAL = "decimal(22,3)"
POUNDS_DECIMAL = "decimal(16,6)"
POUNDS_SUM_DECIMAL = "decimal(26,6)"

INPUT_SCHEMAS = {
    "meter_readings": f"""
        ingest_seq bigint, account_id bigint, fuel string, meter_point string, meter string,
        interval_start bigint, interval_end bigint, consumption {KWH_DECIMAL}, received_at timestamp""",
    "energy_samples": f"""
        sample_id bigint, account_id bigint, fuel string, meter_point string,
        sampled_at timestamp, kwh {KWH_DECIMAL}, received_at timestamp""",
    "agreements": f"""
        account_id bigint, tariff string, valid_from bigint, valid_to bigint, offpeak_threshold {RATE_DECIMAL}""",
    "unit_rates": f"""
        tariff string, rate_type string, valid_from bigint, valid_to bigint,
        value_exc_vat {RATE_DECIMAL}, value_inc_vat {RATE_DECIMAL}, comment string""",
    "reduced_rates": f"""
        valid_from bigint, valid_to bigint, value_exc_vat {RATE_DECIMAL}, value_inc_vat {RATE_DECIMAL}, comment string""",
    "saving_sessions": """
        session_id bigint, account_id bigint, code string, start_at bigint, end_at bigint,
        points_per_kwh int, total_participants int, points int""",
    "dispatches": """
        dispatch_id bigint, account_id bigint, meter_point string, start_at bigint, end_at bigint,
        slots array<struct<start_at: bigint, end_at: bigint>>""",
    "account_docs": """
        doc_id bigint, account_id bigint, fetched_at timestamp, body string""",
    "rate_pages": """
        doc_id bigint, tariff string, rate_type string, page int, fetched_at timestamp, body string""",
    "consumption_pages": """
        doc_id bigint, account_id bigint, fuel string, meter_point string, meter string, page int,
        fetched_at timestamp, body string""",
    "cheap_slot_docs": """
        doc_id bigint, fetched_at timestamp, body string""",
    "fast_feed_docs": """
        doc_id bigint, endpoint string, account_id bigint, fuel string, meter_point string, entity_id string,
        fetched_at timestamp, body string""",
    "calorific_values": """
        publication_id bigint, region string, day_start bigint, mj_per_m3 decimal(8,4)""",
}
