"""Extract accounts, unit rates, settled consumption and promotions from the supplier's landed responses.

The extractors expect documents already parsed with the matching ``BodySchema``.
"""

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_size, col, expr, lit, posexplode

from tallywatt.functions.clock import HALF_HOUR, parse_instant, parse_local_instant
from tallywatt.operators.versions import get_latest_version
from tallywatt.schemas import (
    ELECTRICITY,
    FUELS,
    GAS,
    KWH_DECIMAL,
    OPEN_END_EPOCH,
    OPEN_START_EPOCH,
    RATE_DECIMAL,
    REGISTERS,
)
from tallywatt.sources.landed import BodySchema, extract_entries

# Imported agreements treat rates up to this many pence as off-peak.
DEFAULT_OFFPEAK_THRESHOLD = Decimal(10)

# The time zone in which promotions are announced.
PROMOTION_ZONE = "Europe/London"

_METER_POINT_FIELDS = """
    meters: array<struct<serial_number: string>>,
    agreements: array<struct<tariff_code: string, valid_from: string, valid_to: string>>"""
_PROMOTIONS_TYPE = "array<struct<start: string, end: string, price_exc_vat: string, price_inc_vat: string, reason: string>>"

ACCOUNT_SCHEMA = BodySchema(
    f"""struct<properties: array<struct<
        electricity_meter_points: array<struct<mpan: string, {_METER_POINT_FIELDS}>>,
        gas_meter_points: array<struct<mprn: string, {_METER_POINT_FIELDS}>>>>>""",
    lists=("properties",),
)
RATE_PAGE_SCHEMA = BodySchema(
    """struct<next: string, results: array<struct<
        valid_from: string, valid_to: string, value_exc_vat: string, value_inc_vat: string>>>""",
    lists=("results",),
)
CONSUMPTION_PAGE_SCHEMA = BodySchema(
    "struct<next: string, results: array<struct<interval_start: string, interval_end: string, consumption: string>>>",
    lists=("results",),
)
PROMOTION_LIST_SCHEMA = BodySchema(
    f"struct<upcoming: {_PROMOTIONS_TYPE}, past: {_PROMOTIONS_TYPE}>",
    lists=("upcoming", "past"),
)

BODY_SCHEMAS = {
    "account_docs": ACCOUNT_SCHEMA,
    "cheap_slot_docs": PROMOTION_LIST_SCHEMA,
    "rate_pages": RATE_PAGE_SCHEMA,
    "consumption_pages": CONSUMPTION_PAGE_SCHEMA,
}

# The meter point ID field for each fuel. The order here determines the order of the extracted entries.
_METER_POINT_ID_FIELDS = {ELECTRICITY: "mpan", GAS: "mprn"}


def _first_meter_points_expr(array_field: str) -> str:
    """Build SQL that concatenates ``array_field`` from the first property's first meter point of each fuel.

    Electricity comes first, and each item is tagged with its fuel and meter point.
    """
    fuel_exprs = []
    for fuel, id_field in _METER_POINT_ID_FIELDS.items():
        point_expr = f"get(get(content.properties, 0).{fuel}_meter_points, 0)"
        item_expr = f"struct('{fuel}' AS fuel, {point_expr}.{id_field} AS meter_point, item AS item)"
        fuel_exprs.append(
            f"transform(nvl({point_expr}.{array_field}, array()), item -> {item_expr})"
        )
    return f"concat({', '.join(fuel_exprs)})"


def extract_raw_agreements(accounts: DataFrame) -> DataFrame:
    """Extract the agreements of each document's first property, keeping their values as raw strings."""
    exploded = accounts.select(
        "*",
        posexplode(expr(_first_meter_points_expr("agreements"))).alias(
            "entry_no", "entry"
        ),
    )
    return exploded.select(
        "doc_id", "entry_no", "account_id", "entry.fuel", "entry.item.*"
    )


def extract_agreement_entries(
    accounts: DataFrame, offpeak_threshold: Decimal = DEFAULT_OFFPEAK_THRESHOLD
) -> DataFrame:
    """Extract the first property's agreements in their stored form.

    Zero-length validity intervals are rejected; inverted ones are not.
    """
    columns = {
        "tariff": col("entry.item.tariff_code"),
        "valid_from": parse_instant(col("entry.item.valid_from")),
        "valid_to": parse_instant(col("entry.item.valid_to"), blank=OPEN_END_EPOCH),
        "offpeak_threshold": lit(offpeak_threshold).cast(RATE_DECIMAL),
    }
    rejection_rules = {
        "no_tariff": "tariff IS NULL",
        "bad_time": "valid_from IS NULL OR valid_to IS NULL",
        "bad_interval": "valid_from = valid_to",
    }
    return extract_entries(
        accounts, _first_meter_points_expr("agreements"), columns, rejection_rules
    )


def extract_account_meters(accounts: DataFrame) -> DataFrame:
    """Extract the meters in each account's latest readable document, keeping the last entry per serial number."""
    meters = accounts.where("readable").selectExpr(
        "account_id", "doc_id", f"{_first_meter_points_expr('meters')} AS meters"
    )
    exploded = (
        get_latest_version(meters, ["account_id"], ["doc_id"])
        .selectExpr("account_id", "posexplode(meters) AS (entry_no, entry)")
        .selectExpr(
            "account_id",
            "nvl(entry.item.serial_number, '') AS meter",
            "entry.fuel",
            "entry.meter_point",
            "entry_no",
        )
    )
    return get_latest_version(exploded, ["account_id", "meter"], ["entry_no"]).drop(
        "entry_no"
    )


def extract_meter_points(accounts: DataFrame) -> DataFrame:
    """Extract every property's meter points and their ``serials`` from each account's latest readable document.

    ``is_first`` flags the meter points that the import reads. An account with no meter points gets one row of nulls.
    """
    fuel_exprs = [
        f"""transform(nvl(property.{fuel}_meter_points, array()), (point, point_no) -> struct(
                '{fuel}' AS fuel, point.{id_field} AS meter_point, property_no + point_no = 0 AS is_first,
                point.meters.serial_number AS serials))"""
        for fuel, id_field in _METER_POINT_ID_FIELDS.items()
    ]
    points_expr = f"flatten(transform(content.properties, (property, property_no) -> concat({', '.join(fuel_exprs)})))"
    documents = accounts.where("readable").selectExpr(
        "account_id", "doc_id", f"{points_expr} AS points"
    )
    return get_latest_version(documents, ["account_id"], ["doc_id"]).selectExpr(
        "account_id", "inline_outer(points)"
    )


def extract_rate_entries(pages: DataFrame) -> DataFrame:
    """Extract the unit rates from each page. A missing validity bound is open-ended; a malformed one is rejected."""
    columns = {
        "valid_from": parse_instant(col("entry.valid_from"), blank=OPEN_START_EPOCH),
        "valid_to": parse_instant(col("entry.valid_to"), blank=OPEN_END_EPOCH),
        "value_exc_vat": col("entry.value_exc_vat").try_cast(RATE_DECIMAL),
        "value_inc_vat": col("entry.value_inc_vat").try_cast(RATE_DECIMAL),
    }
    rejection_rules = {
        "bad_time": "valid_from IS NULL OR valid_to IS NULL",
        "bad_value": "value_exc_vat IS NULL OR value_inc_vat IS NULL",
        "bad_interval": "valid_to < valid_from",
        "bad_register": f"rate_type NOT IN {REGISTERS}",
    }
    return extract_entries(pages, "content.results", columns, rejection_rules)


def extract_consumption_entries(
    pages: DataFrame, known_fuels_only: bool = False
) -> DataFrame:
    """Extract the interval readings from each page."""
    columns = {
        "interval_start": parse_instant(col("entry.interval_start")),
        "interval_end": parse_instant(col("entry.interval_end")),
        "consumption": col("entry.consumption").try_cast(KWH_DECIMAL),
    }
    rejection_rules = {
        **({"bad_fuel": f"fuel NOT IN {FUELS}"} if known_fuels_only else {}),
        "bad_time": "interval_start IS NULL OR interval_end IS NULL",
        "bad_interval": "interval_end <= interval_start",
        "bad_value": "consumption IS NULL",
    }
    return extract_entries(pages, "content.results", columns, rejection_rules)


def extract_promotion_entries(
    documents: DataFrame, zone: str = PROMOTION_ZONE, with_slots_only: bool = False
) -> DataFrame:
    """Extract the promotions from each document, upcoming ones first so that past entries take precedence on conflict."""
    columns = {
        "start_at": parse_local_instant(col("entry.start"), zone),
        "end_at": parse_local_instant(col("entry.end"), zone),
        "price_exc_vat": col("entry.price_exc_vat").try_cast(RATE_DECIMAL),
        "price_inc_vat": col("entry.price_inc_vat").try_cast(RATE_DECIMAL),
        "reason": col("entry.reason"),
    }
    rejection_rules = {
        "bad_time": "start_at IS NULL OR end_at IS NULL",
        "bad_value": "price_exc_vat IS NULL OR price_inc_vat IS NULL",
        **(
            {"too_short": f"end_at - start_at < {HALF_HOUR}"} if with_slots_only else {}
        ),
    }
    return extract_entries(
        documents,
        "concat(nvl(content.upcoming, array()), nvl(content.past, array()))",
        columns,
        rejection_rules,
    )


def apply_page_limit(documents: DataFrame, source: str, limit: int | None) -> DataFrame:
    """Filter documents to those within the page limit. A meter's first consumption page is always kept."""
    if limit is None or "page" not in documents.columns:
        return documents
    return documents.where(
        col("page") <= (max(limit, 1) if source == "consumption_pages" else limit)
    )


def summarise_pages(pages: DataFrame, source: str, limit: int) -> DataFrame:
    """Parse the raw pages within the limit and return each one's entry count and whether pagination is truncated there."""
    parsed = BODY_SCHEMAS[source].parse(apply_page_limit(pages, source, limit))
    return parsed.select(
        lit(source).alias("source"),
        "doc_id",
        "page",
        array_size("content.results").alias("entries"),
        expr(f"page = {limit} AND nvl(content.next, '') <> '' AS cut_short"),
    ).distinct()
