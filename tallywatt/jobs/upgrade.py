"""Migrate the schema of a store that predates day and night registers."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tallywatt.schemas import RATE_DECIMAL, STANDARD_REGISTER
from tallywatt.sources.store import PRICE, TableStore
from tallywatt.sources.table import TableSpec

PRICE_WITHOUT_REGISTERS = TableSpec(
    PRICE.name,
    f"tariff string, valid_from bigint, valid_to bigint, value_exc_vat {RATE_DECIMAL}, value_inc_vat {RATE_DECIMAL}, comment string",
    ("tariff", "valid_from", "valid_to"),
)


def add_default_register(rates: DataFrame) -> DataFrame:
    """Add a ``rate_type`` column set to the standard register if the column is missing."""
    return (
        rates
        if "rate_type" in rates.columns
        else rates.withColumn("rate_type", lit(STANDARD_REGISTER))
    )


def upgrade_rate_table(store: TableStore) -> bool:
    """Add ``rate_type`` to the rate table's schema and key if missing. Return whether the table was migrated."""
    rates = store[PRICE].read()
    needs_upgrade = "rate_type" not in rates.columns
    if needs_upgrade:
        store[PRICE].replace(add_default_register(rates))
    return needs_upgrade
