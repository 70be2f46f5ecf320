"""Shuffle numeric columns as compressed, batched messages.

Shuffling one Spark row per word of a corpus costs about thirty bytes, five times the word itself. A *message*
(``Parcel``) is a single row holding all the entries that an ``origin`` sends to a ``target``, at two to five bytes
per entry. Spark still handles partitioning, grouping and fault recovery.

With very many targets, each message would hold only a few entries. :class:`ShuffleRouter` then routes them through
relays, which keeps messages large at the cost of one extra shuffle per thousandfold increase in targets.
"""

import itertools
import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, PandasCogroupedOps
from pyspark.sql.functions import col

from tallywatt.llm.support.arrays import factorize, find_runs
from tallywatt.llm.support.hashing import mix64
from tallywatt.llm.support.shipping import ship_code
from tallywatt.llm.support.tasks import (
    Columns,
    ddl_to_arrow_schema,
    map_slices,
    build_record_batch,
)

PARCELS = "target long, origin long, payload binary"

# Maximum number of messages that one origin or relay splits its entries into.
FAN_OUT = 1024

# Byte planes have skewed values but few repeated sequences, so spend minimal time on match finding.
_ENTROPY_CODING = zstandard.ZstdCompressionParameters(
    strategy=zstandard.STRATEGY_FAST, window_log=17, hash_log=6, min_match=7
)

type Parcel = tuple[int, int, bytes]


def pack_columns(*columns: np.ndarray) -> bytes:
    """Compress columns of 64-bit values one byte plane at a time, omitting high-order planes that are all zero."""
    return next(_pack_slices([0, None], *columns))


def _pack_slices(bounds: Sequence[int | None], *columns: np.ndarray) -> Iterator[bytes]:
    columns = [_to_byte_planes(column) for column in columns]
    compressor = zstandard.ZstdCompressor(compression_params=_ENTROPY_CODING)
    for start, end in itertools.pairwise(bounds):
        chunks, stream = [
            planes[:, start:end] for planes in columns
        ], compressor.compressobj()
        parts = [
            np.array(
                [len(chunks), *(size for chunk in chunks for size in chunk.shape)],
                "<i4",
            ).tobytes()
        ]
        for plane in itertools.chain(*chunks):
            parts += stream.compress(plane), stream.flush(
                zstandard.COMPRESSOBJ_FLUSH_BLOCK
            )
        yield b"".join([*parts, stream.flush()])


def _to_byte_planes(column: np.ndarray) -> np.ndarray:
    values = np.ascontiguousarray(column).view(np.uint64)
    width = (int(values.max(initial=0)).bit_length() + 7) // 8
    return np.ascontiguousarray(values.view(np.uint8).reshape(-1, 8)[:, :width].T)


def unpack_columns(*payloads: bytes, leading: int | None = None) -> list[np.ndarray]:
    """Decompress and concatenate payloads with the same columns, optionally only the first ``leading`` columns.

    Columns are returned as int64; callers must view float columns as floats again.
    """
    shapes = [_read_column_shapes(payload) for payload in payloads]
    decompressor = zstandard.ZstdDecompressor()
    columns = [np.zeros(length, np.int64) for length in sum(shapes)[:leading, 1]]
    unfilled = [column.view(np.uint8).reshape(-1, 8) for column in columns]
    for payload, shape in zip(payloads, shapes, strict=True):
        selected, stream = shape[:leading].tolist(), decompressor.stream_reader(
            memoryview(payload)[4 + shape.nbytes :]
        )
        planes = np.frombuffer(
            stream.read(sum(width * length for width, length in selected)), np.uint8
        )
        for col_index, (width, length) in enumerate(selected):
            for byte_index in range(width):
                unfilled[col_index][:length, byte_index], planes = (
                    planes[:length],
                    planes[length:],
                )
            unfilled[col_index] = unfilled[col_index][length:]
    return columns


def _read_column_shapes(payload: bytes) -> np.ndarray:
    return np.frombuffer(
        payload, "<i4", 2 * int.from_bytes(payload[:4], "little"), 4
    ).reshape(-1, 2)


class ShuffleRouter:
    """Route entries to about ``num_targets`` targets: directly if few, otherwise via a butterfly network of relays.

    Each relay serves one bucket of origins and one bucket of targets. At each level the origin buckets merge as the
    target buckets split, so there are always as many relays as targets, and none receives more than a target does.
    """

    def __init__(self, num_targets: int) -> None:
        self._levels = math.ceil(math.log(max(num_targets, 2), FAN_OUT)) - 1
        self._fan_out = math.ceil(max(num_targets, 2) ** (1 / (self._levels + 1)))

    def deal(
        self, targets: np.ndarray, origin: int, *columns: np.ndarray
    ) -> Iterator[Parcel]:
        """Pack the entries of ``columns`` into messages for the first hop to their targets. Runs inside a task."""
        if not self._levels:
            return _pack_by_target(targets, origin, columns)
        return self._onward(
            0, origin, [*columns, np.full(len(targets), origin), targets]
        )

    def carry(self, messages: DataFrame) -> DataFrame:
        """Forward the output of :meth:`deal` through all relay levels, returning messages for the final targets."""
        for level in range(1, self._levels + 1):
            messages = apply_by_target(partial(self._relay, level), messages)
        return messages

    def _relay(self, level: int, relay_id: int, messages: pa.Table) -> Iterator[Parcel]:
        return self._onward(
            level,
            relay_id,
            unpack_columns(*messages.sort_by("origin")["payload"].to_pylist()),
        )

    def _onward(
        self, level: int, sender: int, columns: list[np.ndarray]
    ) -> Iterator[Parcel]:
        origins, targets = columns[-2:]
        if level == self._levels:
            return _pack_by_target(targets, sender, columns[:-1])
        origin_buckets = self._fan_out ** (self._levels - level)
        target_buckets = self._fan_out ** (level + 1)
        # Entries with different column counts use separate relays.
        relay_ids = (
            len(columns) * origin_buckets + mix64(origins) % origin_buckets
        ) * target_buckets + mix64(targets) % target_buckets
        return _pack_by_target(relay_ids, sender, columns)


def _pack_by_target(
    targets: np.ndarray, origin: int, columns: Sequence[np.ndarray]
) -> Iterator[Parcel]:
    if (targets[1:] < targets[:-1]).any():
        order = factorize(targets)[0].astype(np.uint16).argsort(kind="stable")
        targets, columns = targets.take(order), [
            column.take(order) for column in columns
        ]
    starts = find_runs(targets)[0]
    payloads = _pack_slices([*starts.tolist(), len(targets)], *columns)
    return (
        (target, origin, payload)
        for target, payload in zip(targets[starts].tolist(), payloads, strict=True)
    )


def unpack_with_origins(messages: pa.Table, width: int) -> list[np.ndarray]:
    """Unpack messages into an origin column and ``width`` data columns, ordered by origin and then send order."""
    if not len(messages):
        return [np.empty(0, np.int64)] * (1 + width)
    senders, payloads = zip(
        *sorted(
            zip(
                messages["origin"].to_pylist(),
                messages["payload"].to_pylist(),
                strict=True,
            )
        )
    )
    columns = unpack_columns(*payloads)
    if len(columns) == width:
        return [
            np.repeat(
                senders, [_read_column_shapes(payload)[0, 1] for payload in payloads]
            ),
            *columns,
        ]
    order = columns[-1].argsort(kind="stable")
    return [column.take(order) for column in (columns[-1], *columns[:-1])]


def unpack_without_origins(messages: pa.Table, width: int) -> list[np.ndarray]:
    """Like :func:`unpack_with_origins`, but omit the origin column."""
    return unpack_with_origins(messages, width)[1:]


def unpack_leading_columns(message: pa.Table, count: int) -> list[np.ndarray]:
    """Unpack the first ``count`` columns of a stored message without decompressing the rest."""
    return (
        unpack_columns(*message["payload"].to_pylist(), leading=count)
        if len(message)
        else [np.empty(0, np.int64)] * count
    )


def apply_by_target(
    func: Callable[..., Iterable[tuple]], *dfs: DataFrame, ddl: str = PARCELS
) -> DataFrame:
    """Group one or two DataFrames by ``target``, call ``func`` with each key and its rows, and return its output."""
    schema = ddl_to_arrow_schema(ddl)

    def apply_group(key: tuple[pa.Scalar], *tables: pa.Table) -> pa.Table:
        columns = list(zip(*func(key[0].as_py(), *tables), strict=True))
        return (
            pa.table(build_record_batch(schema, columns))
            if columns
            else schema.empty_table()
        )

    ship_code(dfs[0].sparkSession)
    if len(dfs) == 1:
        return (
            dfs[0]
            .groupBy("target")
            .applyInArrow(lambda key, rows: apply_group(key, rows), ddl)
        )
    return cogroup_by_target(*dfs).applyInArrow(
        lambda key, left, right: apply_group(key, left, right), ddl
    )


def map_messages(
    func: Callable[[int, pa.Table], Iterable[Parcel]], messages: DataFrame
) -> DataFrame:
    """Like :func:`apply_by_target` for a table with one row per target, which needs no shuffle."""

    def process_slice(
        payloads: pa.Array, origins: pa.Array, targets: pa.Array
    ) -> Iterator[Columns]:
        rows = pa.table({"origin": origins, "payload": payloads})
        for index, target in enumerate(targets.to_pylist()):
            for batch in itertools.batched(func(target, rows.slice(index, 1)), 4096):
                yield list(zip(*batch, strict=True))

    return map_slices(
        messages.select("payload", "origin", "target"), process_slice, PARCELS
    )


def cogroup_by_target(left: DataFrame, right: DataFrame) -> PandasCogroupedOps:
    """Cogroup two DataFrames by ``target``. Aliasing avoids ambiguous columns when one derives from the other."""
    left, right = (
        df.select(*(col(name).alias(name) for name in df.columns))
        for df in (left, right)
    )
    return left.groupBy("target").cogroup(right.groupBy("target"))
