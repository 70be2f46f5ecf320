"""Tables for model metadata: evaluation metrics and load shape centroids."""

import logging
from collections.abc import Mapping

from pyspark.sql.functions import explode, lit, map_from_arrays

from tallywatt.sources.store import TableStore
from tallywatt.sources.table import TableSpec

MODEL_QUALITY = TableSpec(
    "models/quality", "model string, measure string, value double", ("model", "measure")
)
LOAD_SHAPE_CENTRES = TableSpec(
    "models/load_shape_centres",
    "cluster int, days bigint, centre array<double>",
    ("cluster",),
)

_log = logging.getLogger(__name__)


def record_model_metrics(
    store: TableStore, model_name: str, metrics: Mapping[str, float | None]
) -> None:
    """Log a model's metrics on held-out data and upsert them into the model quality table."""
    _log.info("%s: %s", model_name, dict(metrics))
    metrics_map = map_from_arrays(
        lit(list(metrics)), lit(list(metrics.values())).cast("array<double>")
    )
    rows = store.spark.range(1, numPartitions=1).select(
        explode(metrics_map).alias("measure", "value")
    )
    store[MODEL_QUALITY].upsert(rows.withColumn("model", lit(model_name)))
