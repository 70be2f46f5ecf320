"""Shared parsing and validation for landed responses, whose JSON ``body`` may be malformed.

A *parsed* table has the request columns, a ``readable`` flag and, for readable bodies, the parsed ``content``.
An *entry* table has one row per element of a body's array, with ``fault`` set if it fails validation,
and one row with a null ``entry_no`` for each document that has no elements. A single pass over the bodies
therefore yields the valid entries, the rejected entries and the unreadable documents.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    exists,
    explode,
    expr,
    from_json,
    inline,
    lit,
    map_keys,
    struct,
    transform,
    when,
    xxhash64,
)

from tallywatt.functions.validation import first_validation_error
from tallywatt.schemas import ENTRY_ORDER

# Request metadata columns and their types. Each source has a subset of them.
REQUEST_COLUMNS = {
    "endpoint": "string",
    "account_id": "bigint",
    "fuel": "string",
    "meter_point": "string",
    "meter": "string",
    "entity_id": "string",
    "tariff": "string",
    "rate_type": "string",
    "page": "int",
}

_INTERNAL_COLUMNS = (
    "endpoint",
    "entity_id",
    "page",
    "fetched_at",
    "body",
    "readable",
    "entry",
    "fault",
)
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}


@dataclass(frozen=True)
class BodySchema:
    """The schema of a response body. A readable body has at least one of the top-level arrays in ``lists``, if given.

    Numeric fields are declared as strings and cast per entry, so a failed cast invalidates only that entry.
    """

    schema: str
    lists: tuple[str, ...] = ()

    def content(self) -> Column:
        """Return the parsed ``body``, or null if it is not well-formed JSON matching this schema.

        Wrapping the result in a one-element array lets the checks reference it repeatedly while parsing only once.
        """

        def validate_body(parsed: Column) -> Column:
            body = parsed["fields"]["body"]
            array_checks = [body[name].isNotNull() for name in self.lists] or [
                lit(True)
            ]
            return when(_is_fully_parsed(parsed) & reduce(or_, array_checks), body)

        return transform(array(_parse_body(self.schema)), validate_body)[0]

    def parse(self, docs_df: DataFrame) -> DataFrame:
        """Add the ``content`` and ``readable`` columns, keeping the raw ``body`` only where it is unreadable.

        The content comes from a generator (``explode``) because Spark would inline a plain column expression
        into every filter on it and reparse the body each time.
        """
        parsed = docs_df.withColumn("content", explode(array(self.content())))
        is_readable = col("content").isNotNull()
        return parsed.withColumns(
            {"readable": is_readable, "body": when(~is_readable, col("body"))}
        )


def _parse_body(schema: str) -> Column:
    """Parse the body as the first of two keys in a ``fields`` map, since ``from_json`` alone ignores trailing text.

    The second key is a sentinel named after the body's hash, so trailing text cannot spoof it.
    """
    wrapped_json = concat(
        lit('{"fields":{"body":'), "body", lit(',"'), _body_hash(), lit('":null}}')
    )
    return from_json(
        wrapped_json,
        f"fields map<string, {schema}>, corrupt string",
        _STRICT_JSON_OPTIONS,
    )


def _body_hash() -> Column:
    return xxhash64("body").cast("string")


def _is_fully_parsed(parsed: Column) -> Column:
    return (map_keys(parsed["fields"]) == array(lit("body"), _body_hash())) & parsed[
        "corrupt"
    ].isNull()


def extract_entries(
    parsed: DataFrame,
    array_expr: str,
    columns: Mapping[str, Column],
    rules: Mapping[str, str],
) -> DataFrame:
    """Explode ``array_expr``, derive ``columns`` from each ``entry`` and set ``fault`` to its first error in ``rules``.

    The columns come from a generator (``inline``) to avoid re-evaluation, as in :meth:`BodySchema.parse`.
    """
    values_struct = struct(*(column.alias(name) for name, column in columns.items()))
    return (
        parsed.selectExpr(
            "* EXCEPT (content)", f"posexplode_outer({array_expr}) AS (entry_no, entry)"
        )
        .select("*", inline(array(values_struct)))
        .withColumn("fault", first_validation_error(rules))
        .withColumn("entry", expr("IF(fault IS NULL, NULL, entry)"))
    )


def get_valid_entries(entries_df: DataFrame) -> DataFrame:
    """Return the entries that passed validation, with their ordering, key and value columns."""
    data_columns = [
        name
        for name in entries_df.columns
        if name not in {*ENTRY_ORDER, *_INTERNAL_COLUMNS}
    ]
    return entries_df.where("entry_no IS NOT NULL AND fault IS NULL").select(
        *ENTRY_ORDER, *data_columns
    )


def get_rejected_entries(entries_df: DataFrame, source: str) -> DataFrame:
    """Return the distinct entries that failed validation, serialised as JSON and with the ``reason``."""
    return (
        entries_df.where("entry_no IS NOT NULL AND fault IS NOT NULL")
        .selectExpr(
            *ENTRY_ORDER, "fetched_at", "fault AS reason", "to_json(entry) AS entry"
        )
        .distinct()
        .withColumn("source", lit(source))
    )


def get_unreadable_documents(parsed: DataFrame, source: str) -> DataFrame:
    """Return the distinct unreadable documents in a parsed or entry table, with the ``reason``."""
    is_json = exists(array(_parse_body("string")), _is_fully_parsed)
    reason = (
        when(expr("nvl(body, '') = ''"), "empty")
        .when(is_json, "wrong_shape")
        .otherwise("not_json")
    )
    request_exprs = [
        name if name in parsed.columns else f"CAST(NULL AS {dtype}) AS {name}"
        for name, dtype in REQUEST_COLUMNS.items()
    ]
    unreadable_df = (
        parsed.where("NOT readable")
        .selectExpr("doc_id", *request_exprs, "fetched_at", "body")
        .distinct()
    )
    return unreadable_df.withColumns({"source": lit(source), "reason": reason})
