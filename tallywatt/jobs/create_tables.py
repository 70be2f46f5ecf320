"""Create the five core tables of a store and bulk-load existing data into them."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, explode, lit, struct

from tallywatt.functions.validation import first_validation_error
from tallywatt.jobs.arrivals import forget_imports
from tallywatt.operators.placement import UTC_DAY, repartition_by_day
from tallywatt.operators.readings import with_feed
from tallywatt.operators.versions import get_latest_version
from tallywatt.schemas import (
    FUELS,
    INTERVAL_COLUMNS,
    REGISTERS,
    STANDARD_REGISTER,
    USAGE_ORDER,
)
from tallywatt.session import run_concurrently
from tallywatt.sources.store import (
    PRICE,
    REDUCED_RATES,
    REJECTED_AT_LOAD,
    SAVING_SESSION,
    TARIFF,
    USAGE,
    TableStore,
)
from tallywatt.sources.table import TableSpec

_UINT32_RANGE = (0, 2**32 - 1)
_INT32_RANGE = (-(2**31), 2**31 - 1)
_VALIDITY_COLUMNS = ("valid_from", "valid_to")
_VALUE_COLUMNS = ("value_exc_vat", "value_inc_vat")

# These constraints apply to every table that has the column.
_ALLOWED_VALUES = {"fuel": FUELS, "rate_type": REGISTERS}
_MAX_TEXT_LENGTHS = {"tariff": 128, "meter": 128, "comment": 128, "code": 50}


@dataclass(frozen=True)
class TableRules:
    """A table's row constraints beyond its key, and the ``defaults`` for columns missing from the source."""

    layout: TableSpec
    bounds: tuple[str, str]
    required: tuple[str, ...]
    defaults: Mapping[str, object] = field(default_factory=dict)
    bound_range: tuple[int, int] = _UINT32_RANGE
    newest_by: tuple[str, ...] = ()

    @property
    def never_null(self) -> list[str]:
        """The non-nullable columns."""
        return list(dict.fromkeys([*self.bounds, *self.layout.key, *self.required]))


CORE_TABLES = (
    TableRules(
        TARIFF, _VALIDITY_COLUMNS, ("offpeak_threshold",), {"offpeak_threshold": 0}
    ),
    TableRules(
        PRICE, _VALIDITY_COLUMNS, _VALUE_COLUMNS, {"rate_type": STANDARD_REGISTER}
    ),
    TableRules(REDUCED_RATES, _VALIDITY_COLUMNS, _VALUE_COLUMNS),
    TableRules(
        SAVING_SESSION,
        ("start_at", "end_at"),
        ("code", "points_per_kwh"),
        {"points_per_kwh": 1800},
        _INT32_RANGE,
    ),
    TableRules(
        USAGE,
        INTERVAL_COLUMNS,
        ("consumption", "meter", "tariff"),
        {"tariff": ""},
        newest_by=USAGE_ORDER,
    ),
)

# The default source table for each core table.
DEFAULT_SOURCES = {
    "tariff": "agreements",
    "price": "unit_rates",
    "reduced_rates": "reduced_rates",
    "saving_session": "saving_sessions",
    "usage": "meter_readings",
}


def validate(source_df: DataFrame, rules: TableRules) -> DataFrame:
    """Apply the table's defaults and types, and add ``fault`` (the first failed rule) and the raw ``source_row``."""
    defaults = {
        name: lit(value)
        for name, value in rules.defaults.items()
        if name not in source_df.columns
    }
    source_df = source_df.withColumns(
        {"source_row": struct(*source_df.columns), **defaults}
    )
    if rules.layout is USAGE and "meter" in source_df.columns:
        source_df = with_feed(source_df)
    target_types = {
        name: dtype
        for name, dtype in rules.layout.columns().items()
        if name in source_df.columns
    }
    missing_cols = [name for name in rules.never_null if name not in target_types]
    if missing_cols:
        raise ValueError(
            f"The source of {rules.layout.name} lacks the columns {missing_cols}"
        )

    cast_cols = [
        name
        for name, dtype in source_df.dtypes
        if target_types.get(name, dtype) != dtype and name not in defaults
    ]
    min_value, max_value = rules.bound_range
    error_conditions = {
        **{
            f"{name}_does_not_fit": f"{name} IS NULL AND source_row.{name} IS NOT NULL"
            for name in cast_cols
        },
        **{f"no_{name}": f"{name} IS NULL" for name in rules.never_null},
        **{
            f"{name}_out_of_range": f"{name} NOT BETWEEN {min_value} AND {max_value}"
            for name in rules.bounds
        },
        **{
            f"bad_{name}": f"{name} NOT IN {values}"
            for name, values in _ALLOWED_VALUES.items()
            if name in target_types
        },
        **{
            f"{name}_too_long": f"length({name}) > {max_length}"
            for name, max_length in _MAX_TEXT_LENGTHS.items()
            if name in target_types
        },
    }
    columns = [
        col(name).try_cast(dtype).alias(name) for name, dtype in target_types.items()
    ]
    return source_df.select(*columns, "source_row").withColumn(
        "fault", first_validation_error(error_conditions)
    )


def conform(validated_df: DataFrame, rules: TableRules) -> DataFrame:
    """Keep the valid rows, deduplicate them by key, and fill columns missing from the source with null.

    For the usage table, a single shuffle both deduplicates the rows and partitions them for the write.
    """
    valid_df = validated_df.where("fault IS NULL").drop("fault", "source_row")
    null_columns = {
        name: lit(None)
        for name in rules.layout.columns()
        if name not in valid_df.columns
    }
    order_cols = [name for name in rules.newest_by if name not in null_columns]
    key_cols = rules.layout.key
    if rules.layout is USAGE:
        valid_df, key_cols = repartition_by_day(
            valid_df, key_cols, validated_df.count()
        ), (UTC_DAY, *key_cols)
    return (
        get_latest_version(valid_df, key_cols, order_cols)
        .drop(UTC_DAY)
        .withColumns(null_columns)
    )


def create_tables(
    store: TableStore, sources: Mapping[str, DataFrame], overwrite: bool = False
) -> DataFrame:
    """Create the core tables from ``sources``, keyed by table name, and return reconciliation row counts.

    A table without a source is created empty. Invalid rows are quarantined, and valid rows are
    deduplicated by key. Existing tables are replaced only if ``overwrite`` is set.
    """
    existing_tables = [
        rules.layout.name for rules in CORE_TABLES if store[rules.layout].exists()
    ]
    if existing_tables and not overwrite:
        raise FileExistsError(
            f"The tables {existing_tables} exist; confirm that their rows are to be replaced"
        )

    write_tasks, audit_dfs = [], []
    for rules in CORE_TABLES:
        table = store[rules.layout]
        name = rules.layout.name
        validated_df = validate(
            sources[name] if name in sources else table.read(partitions=()), rules
        )
        write_tasks.append(
            partial(
                table.replace,
                conform(validated_df, rules),
                placed=rules.layout is USAGE,
            )
        )
        audit_dfs.append(
            validated_df.selectExpr(f"'{name}'", "fault", "to_json(source_row)")
        )

    audit_df = reduce(DataFrame.union, audit_dfs).toDF(
        "table_name", "reason", "source_row"
    )
    forget_imports(store)
    run_concurrently(
        store.spark,
        *write_tasks,
        lambda: store[REJECTED_AT_LOAD].replace(audit_df.where("reason IS NOT NULL")),
    )
    return _row_counts(store, audit_df)


def _row_counts(store: TableStore, audit_df: DataFrame) -> DataFrame:
    """Return row counts per table. The stored and rejected counts are read back from the written tables."""
    table_names_df = store.spark.range(1).select(
        explode(lit([rules.layout.name for rules in CORE_TABLES]))
    )
    tagged_dfs = [
        audit_df.selectExpr("table_name", "'read' AS kind"),
        table_names_df.selectExpr("*", "'table'"),
        store[REJECTED_AT_LOAD].read().selectExpr("table_name", "'rejected'"),
        *(
            store[rules.layout].read().select(lit(rules.layout.name), lit("stored"))
            for rules in CORE_TABLES
        ),
    ]
    return (
        reduce(DataFrame.union, tagged_dfs)
        .groupBy("table_name")
        .agg(
            *(
                count_if(col("kind") == kind).alias(f"rows_{kind}")
                for kind in ("read", "rejected", "stored")
            )
        )
        .selectExpr(
            "table_name",
            "rows_read",
            "rows_rejected",
            "rows_read - rows_rejected - rows_stored AS rows_replaced",
            "rows_stored",
        )
    )
