"""DuckDB reference SQL for the ``feeds`` queries."""

from tallywatt.plans.fragments_sql import SUPPLY
from tallywatt.plans.readings_sql import SETTLED_READINGS


def _documents_sql(table: str) -> str:
    return f"(SELECT DISTINCT *, TRY_CAST(body AS JSON) AS doc FROM {table})"


def _is_array_sql(path: str) -> str:
    return f"coalesce(json_type(doc, '{path}') = 'ARRAY', false)"


def _unnest_entries_sql(table: str, *paths: str) -> str:
    """Build SQL that unnests the JSON arrays at ``paths`` with a continuous index and the first array's length."""
    array_exprs = [f"json_extract(doc, '{path}[*]')" for path in paths]
    return f"""(
        SELECT * EXCLUDE (body, doc, items), unnest(items) AS entry,
               (generate_subscripts(items, 1) - 1)::INT AS entry_no
        FROM (SELECT *, flatten([{", ".join(array_exprs)}]) AS items, len({array_exprs[0]}) AS in_first
              FROM {_documents_sql(table)}))"""


def _first_meter_point_entries_sql(array_field: str) -> str:
    return _unnest_entries_sql(
        "account_docs",
        *(
            f"$.properties[0].{fuel}_meter_points[0].{array_field}"
            for fuel in ("electricity", "gas")
        ),
    )


def iso_to_epoch_sql(expr: str) -> str:
    """Build SQL that parses an ISO 8601 timestamp with a UTC offset to epoch seconds, or null if invalid."""
    return rf"""CASE WHEN regexp_full_match({expr}, '\d{{4}}-\d\d-\d\dT\d\d:\d\d:\d\d(Z|[+-]\d\d:\d\d)')
                     THEN epoch(TRY_CAST({expr} AS TIMESTAMPTZ))::BIGINT END"""


def _london_to_epoch_sql(expr: str) -> str:
    """Build SQL that parses a London local time, or an ISO timestamp with an offset, to epoch seconds.

    London is on either UTC or UTC+1. The DST offset is used whenever it round-trips to the same local time.
    """
    local_ts = f"TRY_CAST({expr} AS TIMESTAMP)"
    is_dst = f"timezone('Europe/London', to_timestamp(epoch({local_ts}) - 3600)) = {local_ts}"
    return rf"""CASE WHEN regexp_full_match({expr}, '\d{{4}}-\d\d-\d\d[T ]\d\d:\d\d:\d\d')
                     THEN epoch({local_ts})::BIGINT - CASE WHEN {is_dst} THEN 3600 ELSE 0 END
                     ELSE {iso_to_epoch_sql(expr)} END"""


READ_ACCOUNT_AGREEMENTS = f"""
    SELECT doc_id, entry_no, account_id, CASE WHEN entry_no < in_first THEN 'electricity' ELSE 'gas' END AS fuel,
           entry->>'tariff_code' AS tariff_code, entry->>'valid_from' AS valid_from, entry->>'valid_to' AS valid_to
    FROM {_first_meter_point_entries_sql("agreements")}"""

READ_ACCOUNT_METERS = f"""
    WITH last_readable AS (
        SELECT doc_id, doc FROM {_documents_sql("account_docs")} WHERE {_is_array_sql("$.properties")}
        QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY doc_id DESC) = 1
    )
    SELECT account_id, coalesce(entry->>'serial_number', '') AS meter,
           CASE WHEN entry_no < in_first THEN 'electricity' ELSE 'gas' END AS fuel,
           CASE WHEN entry_no < in_first THEN doc->>'$.properties[0].electricity_meter_points[0].mpan'
                ELSE doc->>'$.properties[0].gas_meter_points[0].mprn' END AS meter_point
    FROM {_first_meter_point_entries_sql("meters")} JOIN last_readable USING (doc_id)
    QUALIFY row_number() OVER (PARTITION BY account_id, meter ORDER BY entry_no DESC) = 1"""

READ_RATE_PAGES = f"""
    SELECT * FROM (
        SELECT doc_id, entry_no, tariff, rate_type,
               CASE WHEN coalesce(entry->>'valid_from', '') = '' THEN 0
                    ELSE {iso_to_epoch_sql("(entry->>'valid_from')")} END AS valid_from,
               CASE WHEN coalesce(entry->>'valid_to', '') = '' THEN 2147483647
                    ELSE {iso_to_epoch_sql("(entry->>'valid_to')")} END AS valid_to,
               TRY_CAST(entry->>'value_exc_vat' AS DECIMAL(8,4)) AS value_exc_vat,
               TRY_CAST(entry->>'value_inc_vat' AS DECIMAL(8,4)) AS value_inc_vat
        FROM {_unnest_entries_sql("rate_pages", "$.results")})
    WHERE valid_from <= valid_to AND value_exc_vat IS NOT NULL AND value_inc_vat IS NOT NULL
      AND rate_type IN ('standard', 'day', 'night')"""

READ_CONSUMPTION_PAGES = f"""
    SELECT * FROM (
        SELECT doc_id, entry_no, {SUPPLY}, meter,
               {iso_to_epoch_sql("(entry->>'interval_start')")} AS interval_start,
               {iso_to_epoch_sql("(entry->>'interval_end')")} AS interval_end,
               TRY_CAST(entry->>'consumption' AS DECIMAL(12,4)) AS consumption
        FROM {_unnest_entries_sql("consumption_pages", "$.results")})
    WHERE interval_start < interval_end AND consumption IS NOT NULL"""

_LISTED_POINTS = " UNION ALL ".join(
    f"""SELECT account_id, '{fuel}' AS fuel, point->>'{id_field}' AS meter_point,
               meter_point = (doc->>'$.properties[0].{fuel}_meter_points[0].{id_field}') AS is_first,
               json_extract_string(point, '$.meters[*].serial_number') AS serials
        FROM (SELECT *, unnest(json_extract(doc, '$.properties[*].{fuel}_meter_points[*]')) AS point FROM bodies)"""
    for fuel, id_field in {"electricity": "mpan", "gas": "mprn"}.items()
)

METER_POINT_AUDIT = f"""
    WITH bodies AS (
        SELECT account_id, doc FROM {_documents_sql("account_docs")} WHERE {_is_array_sql("$.properties")}
        QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY doc_id DESC) = 1
    ), listed AS (
        SELECT {SUPPLY}, CASE WHEN bool_or(is_first) THEN 'first' ELSE 'other' END AS place,
               len(list_distinct([serial FOR serial IN flatten(list(serials)) IF serial <> ''])) AS serials
        FROM ({_LISTED_POINTS}) WHERE meter_point IS NOT NULL GROUP BY {SUPPLY}
    ), heard AS (
        SELECT {SUPPLY}, max(interval_end) AS last_reading_end
        FROM (({SETTLED_READINGS}) UNION ALL BY NAME ({READ_CONSUMPTION_PAGES}))
        WHERE fuel IN ('electricity', 'gas') GROUP BY ALL
    )
    SELECT {SUPPLY},
           coalesce(place, CASE WHEN account_id IN (SELECT account_id FROM bodies) THEN 'unlisted' END, 'no_document')
               AS listing,
           coalesce(serials, 0) AS meters, last_reading_end
    FROM listed FULL JOIN heard USING ({SUPPLY})"""

READ_CHEAP_SLOTS = f"""
    SELECT * FROM (
        SELECT doc_id, entry_no,
               {_london_to_epoch_sql("(entry->>'start')")} AS start_at, {_london_to_epoch_sql("(entry->>'end')")} AS end_at,
               TRY_CAST(entry->>'price_exc_vat' AS DECIMAL(8,4)) AS price_exc_vat,
               TRY_CAST(entry->>'price_inc_vat' AS DECIMAL(8,4)) AS price_inc_vat,
               entry->>'reason' AS reason
        FROM {_unnest_entries_sql("cheap_slot_docs", "$.upcoming", "$.past")})
    WHERE start_at IS NOT NULL AND end_at IS NOT NULL AND price_exc_vat IS NOT NULL AND price_inc_vat IS NOT NULL"""

READ_PROVISIONAL_READINGS = f"""
    SELECT * FROM (
        SELECT doc_id, entry_no, {SUPPLY}, 'fast-feed' AS meter,
               TRY_CAST(trunc(TRY_CAST(entry->>0 AS DOUBLE)) AS BIGINT) AS interval_start,
               interval_start + 1800 AS interval_end, TRY_CAST(entry->>1 AS DECIMAL(12,4)) AS consumption
        FROM {_unnest_entries_sql("fast_feed_docs", "$.data")}
        WHERE endpoint = 'readings' AND fuel IN ('electricity', 'gas') AND meter_point IS NOT NULL)
    WHERE interval_start IS NOT NULL AND consumption IS NOT NULL"""

READ_LIVE_READINGS = f"""
    SELECT {SUPPLY}, TRY_CAST(trunc(TRY_CAST(doc->>'$.data[0][0]' AS DOUBLE)) AS BIGINT) AS read_at,
           TRY_CAST(trunc(TRY_CAST(doc->>'$.data[0][1]' AS DOUBLE)) AS BIGINT) AS reading, doc_id
    FROM {_documents_sql("fast_feed_docs")}
    WHERE endpoint = 'current' AND fuel = 'electricity' AND meter_point IS NOT NULL
      AND read_at IS NOT NULL AND reading IS NOT NULL"""

NEWEST_LIVE_READINGS = f"""
    SELECT * FROM ({READ_LIVE_READINGS})
    QUALIFY row_number() OVER (PARTITION BY {SUPPLY} ORDER BY read_at DESC, doc_id DESC) = 1"""

EXPORT_CURRENT_READINGS = f"SELECT * EXCLUDE (doc_id) FROM ({NEWEST_LIVE_READINGS})"

LIST_RESOURCES = f"""
    WITH lists AS (
        SELECT account_id, doc FROM {_documents_sql("fast_feed_docs")} WHERE endpoint = 'entities' AND {_is_array_sql("$")}
        QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY doc_id DESC) = 1
    ), listed AS (
        SELECT DISTINCT account_id, unnest(json_extract_string(doc, '$[*].veId')) AS entity_id FROM lists
    ), details AS (
        SELECT max(doc_id) AS doc_id FROM {_documents_sql("fast_feed_docs")} JOIN listed USING (account_id, entity_id)
        WHERE endpoint = 'entity' AND {_is_array_sql("$.resources")} GROUP BY account_id, entity_id
    )
    SELECT account_id, entity_id, entry_no, entry->>'resourceId' AS uuid, entry->>'name' AS name
    FROM {_unnest_entries_sql("fast_feed_docs", "$.resources")} JOIN details USING (doc_id)"""

LIMIT_PAGES = " UNION ALL ".join(
    f"""SELECT '{table}' AS source, doc_id, page,
               CASE WHEN {_is_array_sql("$.results")} THEN json_array_length(doc, '$.results')::INT END AS entries,
               page = 3 AND {_is_array_sql("$.results")} AND coalesce(doc->>'next', '') <> '' AS cut_short
        FROM {_documents_sql(table)} WHERE page <= 3"""
    for table in ("rate_pages", "consumption_pages")
)

_READABLE_PREDICATES = {
    "account_docs": _is_array_sql("$.properties"),
    "cheap_slot_docs": f"{_is_array_sql('$.upcoming')} OR {_is_array_sql('$.past')}",
    "rate_pages": _is_array_sql("$.results"),
    "consumption_pages": _is_array_sql("$.results"),
    "fast_feed_docs": f"""endpoint IN ('readings', 'current') AND {_is_array_sql("$.data")}
        OR endpoint = 'entity' AND {_is_array_sql("$.resources")} OR endpoint = 'entities' AND {_is_array_sql("$")}""",
}

FEED_QUARANTINE = " UNION ALL ".join(
    f"""SELECT '{table}' AS source, doc_id,
               CASE WHEN coalesce(body, '') = '' THEN 'empty' WHEN doc IS NULL THEN 'not_json'
                    ELSE 'wrong_shape' END AS reason,
               length(body) AS body_chars
        FROM {_documents_sql(table)} WHERE NOT ({is_readable})"""
    for table, is_readable in _READABLE_PREDICATES.items()
)
