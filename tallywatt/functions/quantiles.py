"""Approximate quantiles from a mergeable sketch, for groups too large to sort."""

from pyspark.sql import Column
from pyspark.sql.functions import percentile_approx

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# The relative rank error is at most 1 / ACCURACY.
ACCURACY = 1000


def approximate_quantiles(column: str, suffix: str = "") -> list[Column]:
    """Return one aggregate per entry in ``QUANTILES``. They share a sketch, and each yields a value from the group."""
    percentiles = percentile_approx(column, list(QUANTILES.values()), ACCURACY)
    return [
        percentiles[index].alias(name + suffix) for index, name in enumerate(QUANTILES)
    ]
