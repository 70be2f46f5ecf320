"""Row-level validation helpers."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import expr


def first_validation_error(error_conditions: Mapping[str, str]) -> Column:
    """Return the name of the first SQL error condition that is true, or null if the row is valid."""
    when_clauses = " ".join(
        f"WHEN {condition} THEN '{name}'"
        for name, condition in error_conditions.items()
    )
    return expr(f"CASE {when_clauses} END")
