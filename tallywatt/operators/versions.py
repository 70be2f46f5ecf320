"""Last-write-wins deduplication of versioned records."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr


def get_latest_version(
    df: DataFrame, key_cols: Sequence[str], order_cols: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate by ``key_cols``, keeping the row with the greatest ``order_cols`` values.

    The remaining columns break ties, so the result is independent of row order. Uses an aggregate rather
    than a window so that partial aggregation reduces heavily duplicated keys before the shuffle.
    """
    tiebreak_cols = [
        name for name in df.columns if name not in key_cols and name not in order_cols
    ]
    latest_row = expr(
        f"max(struct({', '.join([*order_cols, *tiebreak_cols])})) AS winner"
    )
    output_cols = [
        name if name in key_cols else f"winner.{name}" for name in df.columns
    ]
    return df.groupBy(*key_cols).agg(latest_row).selectExpr(*output_cols)


def supersedes(new_alias: str = "new", old_alias: str = "old") -> Column:
    """Return a condition that is true when the new version of a reading supersedes the old one from the same feed.

    Versions are compared on their ``LINEAGE_COLUMNS``: deliveries by ``ingest_seq`` and documents by ``doc_id``.
    An imported document replaces any delivery, but a delivery replaces a document only if it arrived later,
    so replaying the history never reverts a correction.
    """
    return expr(
        f"""CASE WHEN {new_alias}.doc_id IS NOT NULL THEN nvl({new_alias}.doc_id > {old_alias}.doc_id, true)
                 WHEN {old_alias}.doc_id IS NOT NULL THEN nvl({new_alias}.arrived_at > {old_alias}.arrived_at, false)
                 ELSE nvl({new_alias}.ingest_seq > {old_alias}.ingest_seq, true) END"""
    )
