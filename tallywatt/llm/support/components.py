"""Distributed connected components for graphs of any size."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count

from tallywatt.llm.support.arrays import label_components
from tallywatt.llm.support.columns import count_partitions
from tallywatt.llm.support.scratch import Scratch
from tallywatt.llm.support.shipping import ship_code

EDGE_SCHEMA = "vertex long, root long"


def connected_components(
    edges: DataFrame, scratch: Scratch, task_edges: int = 1_000_000
) -> DataFrame:
    """Map each vertex to the smallest in its component, given edges from a ``vertex`` to a smaller ``root``.

    The smallest vertex itself has no row. Each task first contracts its own edges; components that span partitions
    are merged by large-star and small-star steps (Kiveris et al., 2014) in a logarithmic number of iterations. These
    use only min aggregations and joins, so the neighbours of a high-degree vertex are never collected.
    """
    ship_code(edges.sparkSession)
    while True:
        edges = scratch.table(edges)
        num_partitions = count_partitions(edges.count(), task_edges)
        edges = scratch.table(
            edges.repartition(num_partitions).mapInArrow(
                _contract_partition, EDGE_SCHEMA
            )
        )
        if num_partitions == 1 or _is_star_forest(edges):
            return edges
        edges = scratch.table(_large_star(edges, scratch.table(_min_neighbours(edges))))
        edges = _small_star(edges, scratch.table(_min_neighbours(edges)))


def _contract_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if edge_arrays := [np.stack(batch.columns) for batch in batches]:
        vertices, endpoints = np.unique(np.hstack(edge_arrays), return_inverse=True)
        roots = vertices[label_components(len(vertices), *endpoints.reshape(2, -1))]
        yield pa.record_batch(
            {"vertex": vertices[roots != vertices], "root": roots[roots != vertices]}
        )


def _is_star_forest(edges: DataFrame) -> bool:
    endpoints = edges.selectExpr(
        "inline(array(struct(vertex AS id, 1 AS leaves), struct(root AS id, 0 AS leaves)))"
    )
    degrees = endpoints.groupBy("id").agg(
        count("*").alias("edges"), F.max("leaves").alias("leaves")
    )
    return degrees.where("leaves = 1 AND edges > 1").count() == 0


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("vertex").agg(F.min("root").alias("lowest"))


def _large_star(edges: DataFrame, min_neighbours: DataFrame) -> DataFrame:
    joined = edges.join(
        min_neighbours.withColumnRenamed("vertex", "root"), "root", "left"
    )
    return joined.select("vertex", coalesce("lowest", "root").alias("root"))


def _small_star(edges: DataFrame, min_neighbours: DataFrame) -> DataFrame:
    joined = edges.join(min_neighbours, "vertex")
    return joined.selectExpr(
        "if(root = lowest, vertex, root) AS vertex", "lowest AS root"
    ).distinct()
