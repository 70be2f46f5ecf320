"""Apply vectorized Arrow/NumPy functions to DataFrames in bounded-size batches."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, arrow_udf, explode, struct, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallywatt.llm.support.arrays import find_runs, slice_by_size
from tallywatt.llm.support.columns import unique_column_name
from tallywatt.llm.support.shipping import ship_code

# Intermediate arrays are many times larger than the input text; at this size they still fit in the CPU cache.
SLICE_BYTES = 1 << 19

type Columns = Sequence[pa.Array | np.ndarray | Sequence]


def ddl_to_arrow_schema(ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(ddl))


def build_record_batch(schema: pa.Schema, columns: Columns) -> pa.RecordBatch:
    arrays = [
        (
            column.cast(field.type)
            if isinstance(column, pa.Array)
            else pa.array(column, field.type)
        )
        for field, column in zip(schema, columns, strict=True)
    ]
    return pa.record_batch(arrays, schema)


def map_slices(
    df: DataFrame,
    func: Callable[..., Iterable[Columns]],
    ddl: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``func`` to the columns of each slice of rows. Slices are sized by the first column's value lengths."""
    schema = ddl_to_arrow_schema(ddl)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for columns in _iter_slices(batch.columns, slice_bytes):
                yield from (
                    build_record_batch(schema, result) for result in func(*columns)
                )

    ship_code(df.sparkSession)
    return df.mapInArrow(process_batches, ddl)


def with_results(
    df: DataFrame,
    inputs: Sequence[Column],
    func: Callable[..., Columns],
    ddl: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add the columns ``func`` computes from ``inputs``, one result per row. Only the inputs are sent to Python."""
    schema = ddl_to_arrow_schema(ddl)
    result_col = unique_column_name(df, "results")

    @arrow_udf(ddl)
    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for columns in _iter_slices(batch.flatten(), slice_bytes):
                yield build_record_batch(schema, func(*columns)).to_struct_array()

    ship_code(df.sparkSession)
    # Wrapping the UDF in explode blocks filter pushdown, which would evaluate it a second time.
    result_df = df.select(
        "*", explode(array(process_batches(struct(*inputs)))).alias(result_col)
    )
    return result_df.drop(*schema.names).select("*", f"{result_col}.*").drop(result_col)


def map_groups(
    df: DataFrame,
    key: str,
    func: Callable[..., Columns],
    ddl: str,
    batch_rows: int,
    order_by: Sequence[str] = (),
) -> DataFrame:
    """Apply ``func`` to the columns of batches of about ``batch_rows`` rows, made of complete, contiguous groups.

    Intended for bounded-size groups that are too numerous for one call each. ``order_by`` may name columns that are
    constant within a group.
    """
    schema = ddl_to_arrow_schema(ddl)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = None
        for batch in batches:
            buffer = batch if buffer is None else pa.concat_batches([buffer, batch])
            group_starts, group_sizes = find_runs(buffer[key].to_numpy())
            boundaries = [
                group_starts[first_group]
                for first_group, _ in slice_by_size(group_sizes, batch_rows)
            ]
            for start, end in zip(boundaries, boundaries[1:], strict=False):
                yield build_record_batch(schema, func(*buffer[start:end].columns))
            buffer = buffer[boundaries[-1] :]
        if buffer is not None:
            yield build_record_batch(schema, func(*buffer.columns))

    ship_code(df.sparkSession)
    # Repartition by a hash of the key. After a join on the key, Spark would skip a shuffle by the key itself and
    # might then split a skewed partition.
    return (
        df.repartition(xxhash64(key))
        .sortWithinPartitions(*order_by, key)
        .mapInArrow(process_batches, ddl)
    )


def _iter_slices(
    columns: Sequence[pa.Array], max_size: int
) -> Iterator[list[pa.Array]]:
    length_func = (
        pc.list_value_length if pa.types.is_list(columns[0].type) else pc.binary_length
    )
    for start, length in slice_by_size(
        length_func(columns[0]).fill_null(0).to_numpy(), max_size
    ):
        yield [column.slice(start, length) for column in columns]
