"""Documents in blocks of a few megabytes, for operators that pass over the same texts several times."""

from collections.abc import Callable, Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallywatt.llm.support.columns import (
    MAX_ID,
    doc_id_sort_key,
    count_partitions,
    text,
)
from tallywatt.llm.support.parcels import PARCELS, apply_by_target, cogroup_by_target
from tallywatt.llm.support.tasks import Columns, ddl_to_arrow_schema, build_record_batch
from tallywatt.llm.support.texts import TextBuffer

BLOCK_BYTES = 4 << 20

# What a row weighs besides its text, so that a block of short texts is bounded too.
ROW_BYTES = 64


@dataclass(frozen=True)
class DocumentBlock:
    """Distinct documents in order of id and text. Positions in a block are the same in every pass."""

    number: int
    ids: np.ndarray
    texts: TextBuffer


class BlockPartitioner:
    """Deals documents out by a hash of id and text, which spreads any source and any group of copies.

    All passes of one query read the same shuffle, so the texts move once, and what a pass finds out reaches
    the next one addressed to a block. A hot line or passage has one entry a block, however often it occurs.
    """

    def __init__(
        self, docs: DataFrame, size: int, block_bytes: int = BLOCK_BYTES
    ) -> None:
        self.count = count_partitions(size, block_bytes)
        self._names = docs.columns
        self._carried = [f"column_{position}" for position in range(len(self._names))]
        lowered = [name.lower() for name in self._names]
        self._read = _make_block_reader(
            *(self._carried[lowered.index(name)] for name in ("doc_id", "text"))
        )
        block = pmod(xxhash64(doc_id_sort_key(), text()), lit(self.count))
        self._rows = docs.select(block, "*").toDF("target", *self._carried)

    def visit(
        self,
        compute: Callable[..., Iterable[tuple]],
        *mail: DataFrame,
        ddl: str = PARCELS,
    ) -> DataFrame:
        """The rows that ``compute`` yields for each block and, if given, the rows of ``mail`` that target it."""
        read = self._read
        return apply_by_target(
            lambda number, rows, *received: compute(read(number, rows)[0], *received),
            self._rows,
            *mail,
            ddl=ddl,
        )

    def with_results(
        self,
        compute: Callable[[DocumentBlock, pa.Table], Columns],
        mail: DataFrame,
        ddl: str,
    ) -> DataFrame:
        """The documents with the columns that ``compute`` returns for each block and its rows of ``mail``."""
        read = self._read
        schema = ddl_to_arrow_schema(ddl)
        names = {
            column: name
            for column, name in zip(self._carried, self._names)
            if name.lower() not in schema.names
        }
        fields = StructType(
            [*(self._rows.schema[column] for column in names), *StructType.fromDDL(ddl)]
        )
        expected = to_arrow_schema(fields)

        def extended(
            key: tuple[pa.Scalar], rows: pa.Table, received: pa.Table
        ) -> pa.Table:
            block, places = read(key[0].as_py(), rows)
            results = build_record_batch(schema, compute(block, received)).take(places)
            # Timestamps arrive in the session's zone and must go back in UTC.
            return pa.table(
                [*rows.select(list(names)).columns, *results.columns], expected.names
            ).cast(expected)

        return (
            cogroup_by_target(self._rows, mail)
            .applyInArrow(extended, fields)
            .toDF(*names.values(), *schema.names)
        )


def _make_block_reader(
    id_column: str, text_column: str
) -> Callable[[int, pa.Table], tuple[DocumentBlock, np.ndarray]]:
    def read(number: int, rows: pa.Table) -> tuple[DocumentBlock, np.ndarray]:
        """A block, and for each of its rows the place of its document."""
        ids = rows[id_column].cast(pa.int64())
        texts = rows[text_column].cast(pa.large_binary())
        table = pa.table({"id": ids.fill_null(MAX_ID), "text": texts.fill_null(b"")})
        order = pc.sort_indices(
            table, [("id", "ascending"), ("text", "ascending")]
        ).to_numpy()
        ids, texts = table.take(order).columns
        is_new = np.append(
            True,
            pc.or_(
                pc.not_equal(ids[1:], ids[:-1]), pc.not_equal(texts[1:], texts[:-1])
            ),
        )
        places = np.empty(len(order), np.int64)
        places[order] = is_new.cumsum() - 1
        return (
            DocumentBlock(
                number, ids.to_numpy()[is_new], TextBuffer.of(texts.filter(is_new))
            ),
            places,
        )

    return read
