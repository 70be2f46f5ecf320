"""SQL fragments shared by the DuckDB reference queries."""

SUPPLY = "account_id, fuel, meter_point"
READING_KEY = f"{SUPPLY}, interval_start, interval_end"
PRODUCT = "CASE WHEN length(tariff) < 8 THEN '' ELSE substr(tariff, 6, length(tariff) - 7) END"


def london_time_sql(epoch_seconds: str) -> str:
    """Build SQL that converts epoch seconds to a London local timestamp."""
    return f"timezone('Europe/London', to_timestamp({epoch_seconds}))"


def utc_time_sql(epoch_seconds: str) -> str:
    """Build SQL that converts epoch seconds to a UTC timestamp."""
    return f"make_timestamp(({epoch_seconds})::BIGINT * 1000000)"


def ratio_sql(numerator: str, denominator: str, scale: int, precision: int) -> str:
    """Build SQL for an exactly rounded decimal division.

    DuckDB divides decimals as floats, so both operands are scaled by one million and divided as integers.
    """
    dividend, divisor = (
        f"(({operand})::DECIMAL(30,6) * 1000000)::HUGEINT"
        for operand in (numerator, denominator)
    )
    rounded = f"sign({dividend}) * sign({divisor}) * ((2 * abs({dividend}) * {10**scale} + abs({divisor})) // (2 * abs({divisor})))"
    return f"(({rounded})::DECIMAL(30,0) * {10**-scale:.{scale}f})::DECIMAL({precision},{scale})"


def price(rate: str) -> str:
    """Build SQL for the cost in pence of a row's consumption at ``rate``."""
    return f"round({rate}::DECIMAL(20,4) * consumption, 4)::DECIMAL(16,4)"


def merge_spans_sql(table: str, keys: str) -> str:
    """Build SQL that merges overlapping or adjacent ``[span_start, span_end)`` intervals for each key."""
    window_spec = f"PARTITION BY {keys} ORDER BY span_start"
    return f"""
        SELECT {keys}, min(span_start) AS span_start, max(span_end) AS span_end FROM (
            SELECT *, count(*) FILTER (span_start > reached) OVER ({window_spec}) AS run FROM (
                SELECT *, max(span_end) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reached
                FROM {table}))
        GROUP BY {keys}, run"""
