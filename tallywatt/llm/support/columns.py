"""Column expressions that identify and order documents."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, lit, sha2, substring, unhex

MAX_ID = 2**63 - 1


def text() -> Column:
    """Return the ``text`` column, with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit("")).alias("text")


def doc_id_sort_key() -> Column:
    """Return a sort key for ``doc_id`` that puts nulls last."""
    return coalesce(col("doc_id").cast("long"), lit(MAX_ID))


def document_key() -> Column:
    """Return a 16-byte hash of id and text, usable as a join key even when ids are null or duplicated."""
    return substring(
        unhex(sha2(concat(doc_id_sort_key().cast("string"), lit(" "), text()), 256)),
        1,
        16,
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that doesn't collide with any column of ``df``."""
    existing = {column.lower() for column in df.columns}
    while name in existing:
        name += "_"
    return name


def total(df: DataFrame, column: Column) -> int:
    """Return the sum of ``column`` over all rows, or 0 if there are none."""
    return df.agg(F.sum(column)).first()[0] or 0


def count_partitions(total_size: int, partition_size: int) -> int:
    """Return the number of partitions needed to hold ``total_size``, with a minimum of one."""
    return max(1, -(-total_size // partition_size))
