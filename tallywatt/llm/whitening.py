"""PCA whitening: centre embeddings, project them onto their principal components, and scale to unit variance.

Fitting takes two scans, one for the mean and one for the outer products of the centred vectors. Each task computes
partial sums, so no vectors are shuffled and the driver collects a single matrix whose size depends only on the
number of dimensions. :mod:`tallywatt.llm.spectrum` computes its leading eigenpairs.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import islice
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, forall, lit, posexplode

from tallywatt.llm.spectrum import SymmetricEigensolver
from tallywatt.llm.support.shipping import ship_code
from tallywatt.llm.support.tasks import (
    Columns,
    ddl_to_arrow_schema,
    map_slices,
    build_record_batch,
    with_results,
)

# The covariance matrix takes 128 MB at this many dimensions.
MAX_DIMENSIONS = 4096

# A smaller fraction of the total variance is indistinguishable from rounding error.
_MIN_VARIANCE_RATIO = 1e-11

_MODEL_SCHEMA = "matrix string, number int, entries array<double>"


def filter_valid_vectors(vectors: DataFrame, column: str = "embedding") -> DataFrame:
    """Keep rows whose vector is non-null and contains no null, infinite or NaN elements."""
    # A null element makes the predicate null, and Spark orders NaN above infinity, so both are filtered out.
    return vectors.where(
        forall(_cast_to_double_array(column), lambda x: F.abs(x) < float("inf"))
    )


@dataclass(frozen=True)
class Moments:
    """The mean (``origin + offset``) and population ``covariance`` of ``count`` vectors.

    The mean is stored in two parts so that centring loses no precision, even for vectors far from zero.
    ``padding`` is the fill value for the missing elements of shorter vectors.
    """

    count: int
    origin: np.ndarray
    offset: np.ndarray
    covariance: np.ndarray
    padding: float

    @classmethod
    def of(
        cls,
        vectors: DataFrame,
        column: str,
        padding: float = 0.0,
        origin: np.ndarray | None = None,
    ) -> Self:
        """Compute the moments of all valid vectors. Pass an approximate mean as ``origin`` to skip the first scan."""
        valid_df = filter_valid_vectors(vectors, column).select(
            _cast_to_double_array(column)
        )
        origin = _compute_mean(valid_df, padding) if origin is None else origin
        ship_code(valid_df.sparkSession)
        partial_sums = valid_df.mapInArrow(
            partial(_sum_centred_outer_products, origin, padding),
            "cell int, product double",
        )
        totals = (
            partial_sums.groupBy("cell")
            .agg(F.sum("product").alias("product"))
            .toArrow()
        )
        upper_triangle = np.zeros((len(origin) + 1, len(origin) + 1))
        upper_triangle.flat[totals["cell"].to_numpy()] = totals["product"].to_numpy()
        if not np.isfinite(upper_triangle).all():
            raise OverflowError("The vectors' squares exceed the range of a double")
        count = round(upper_triangle[-1, -1])
        mean_products = (upper_triangle + np.triu(upper_triangle, 1).T) / max(count, 1)
        offset = mean_products[-1, :-1]
        return cls(
            count,
            origin,
            offset,
            mean_products[:-1, :-1] - np.outer(offset, offset),
            padding,
        )


@dataclass(frozen=True)
class Whitener:
    """A PCA whitening model fitted to ``moments``. Rows of ``components`` are unit vectors, by descending variance."""

    moments: Moments
    variances: np.ndarray
    components: np.ndarray

    @classmethod
    def fit(
        cls,
        vectors: DataFrame,
        components: int = 32,
        column: str = "embedding",
        padding: float = 0.0,
    ) -> Self:
        """Fit up to ``components`` principal components on the rows kept by :func:`filter_valid_vectors`.

        Only ``column`` is read. Rows are not deduplicated, and shorter or empty vectors are padded with ``padding``.
        Zero-variance directions can't be scaled and are dropped, so an empty table or identical vectors yield no
        components. Repeated eigenvalues get an arbitrary orthonormal basis of their eigenspace. Raises ``ValueError``
        if a vector has more than ``MAX_DIMENSIONS`` dimensions.
        """
        moments = Moments.of(vectors, column, padding)
        solver = SymmetricEigensolver(moments.covariance)
        total_variance = np.trace(moments.covariance)
        noise_floor = _MIN_VARIANCE_RATIO * (
            total_variance + moments.offset @ moments.offset
        )
        eigenpairs = list(
            islice(
                solver.descending(), min(components, solver.count_above(noise_floor))
            )
        )
        axes = np.array([pair.vector for pair in eigenpairs]).reshape(
            len(eigenpairs), len(moments.origin)
        )
        return cls(moments, np.array([pair.value for pair in eigenpairs]), axes)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a model written by :meth:`save`. The round trip is lossless."""
        table = (
            spark.read.schema(_MODEL_SCHEMA).parquet(path).toArrow().sort_by("number")
        )
        matrices = defaultdict(list)
        for name, entries in zip(
            table["matrix"].to_pylist(), table["entries"], strict=True
        ):
            matrices[name].append(entries.values.to_numpy())
        (count, padding), origin, offset, variances = matrices["fit"]
        covariance, components = (
            np.reshape(matrices[name], (len(matrices[name]), len(origin)))
            for name in ("covariance", "components")
        )
        return cls(
            Moments(round(count), origin, offset, covariance, float(padding)),
            variances,
            components,
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to ``path``, which must not exist, so that later jobs can project into the same space."""
        moments = self.moments
        fit_stats = [
            np.array([moments.count, moments.padding], float),
            moments.origin,
            moments.offset,
            self.variances,
        ]
        matrices = {
            "fit": fit_stats,
            "covariance": moments.covariance,
            "components": self.components,
        }
        rows = [
            (name, *indexed_row)
            for name, matrix in matrices.items()
            for indexed_row in enumerate(matrix)
        ]
        table = pa.table(
            build_record_batch(
                ddl_to_arrow_schema(_MODEL_SCHEMA), list(zip(*rows, strict=True))
            )
        )
        spark.createDataFrame(table).write.parquet(path)

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / np.trace(self.moments.covariance)

    def transform(self, vectors: DataFrame, column: str = "embedding") -> DataFrame:
        """Add a ``whitened`` array with one value per component, dropping rows that fail :func:`filter_valid_vectors`.

        Elements beyond the fitted dimensions are ignored. An existing ``whitened`` column is replaced, and all other
        columns are preserved.
        """
        moments = self.moments
        scaled_axes = self.components.T / np.sqrt(self.variances)
        project = partial(
            _project, moments.origin, moments.offset, moments.padding, scaled_axes
        )
        return with_results(
            filter_valid_vectors(vectors, column),
            [_cast_to_double_array(column)],
            project,
            "whitened array<double>",
        )

    def identity_error(self, vectors: DataFrame, column: str = "embedding") -> float:
        """Return the maximum absolute difference between the whitened vectors' covariance and the identity matrix.

        On the training vectors this is only rounding error; on new vectors it measures drift.
        """
        whitened_moments = Moments.of(
            self.transform(vectors, column),
            "whitened",
            origin=np.zeros(len(self.variances)),
        )
        return float(
            np.abs(whitened_moments.covariance - np.eye(len(self.variances))).max(
                initial=0
            )
        )


def build_whitening_report(
    vectors: DataFrame, components: int = 32, padding: int = 0
) -> DataFrame:
    """Whiten each integer-valued ``embedding`` and return one row per ``vec_id`` and ``component`` (1-based).

    Alongside ``whitened``, each row has the vector count ``n``, the ``explained`` variance ratio, the measured
    ``identity_error``, and ``deviation``: the squared distance from the mean times n squared, which is an integer.
    ``deviation`` is exact, or null if it overflows a long, as it will on large tables; ``wide_deviation`` holds it up
    to 38 digits. Invalid, duplicate and short vectors are handled as in :meth:`Whitener.fit`.
    """
    vectors = filter_valid_vectors(vectors).select("vec_id", "embedding")
    whitener = Whitener.fit(vectors, components, padding=padding)
    int_embedding_sql = "try_cast(embedding AS array<bigint>)"
    n = whitener.moments.count
    dimensions = len(whitener.moments.origin)
    by_dimension = vectors.selectExpr(
        f"posexplode({int_embedding_sql}) AS (place, x)"
    ).groupBy("place")
    sums = dict(
        by_dimension.agg(
            expr(f"IF(count(x) = count(*), try_sum(try_subtract(x, {padding})), NULL)")
        ).collect()
    )
    sums_sql = ", ".join(
        "NULL" if sums[dim] is None else f"{sums[dim]}L" for dim in range(dimensions)
    )
    diffs_sql = f"""zip_with({int_embedding_sql}, CAST(array({sums_sql}) AS array<bigint>),
        (x, total) -> try_subtract(try_multiply({n}L, try_subtract(nvl(x, {padding}), {padding})), total))"""
    deviation = expr(
        f"aggregate({diffs_sql}, 0L, (total, each) -> try_add(total, try_multiply(each, each)))"
    )
    square_sql = (
        "try_multiply(CAST(each AS decimal(19,0)), CAST(each AS decimal(19,0)))"
    )
    wide_deviation = expr(
        f"aggregate({diffs_sql}, CAST(0 AS decimal(38,0)), (total, each) -> try_add(total, {square_sql}))"
    )
    whitened_df = whitener.transform(vectors).withColumn("deviation", deviation)
    whitened_df = whitened_df.withColumn(
        "wide_deviation", coalesce("deviation", wide_deviation)
    )
    return whitened_df.select(
        "vec_id",
        "deviation",
        "wide_deviation",
        posexplode("whitened").alias("place", "whitened"),
    ).select(
        "vec_id",
        (col("place") + 1).alias("component"),
        lit(n).cast("long").alias("n"),
        "deviation",
        "whitened",
        lit(whitener.explained.tolist())
        .cast("array<double>")[col("place")]
        .alias("explained"),
        lit(whitener.identity_error(vectors)).alias("identity_error"),
        "wide_deviation",
    )


def _cast_to_double_array(column: str) -> Column:
    return col(column).cast("array<double>")


def _to_matrix(vectors: pa.ListArray, dimensions: int, padding: float) -> np.ndarray:
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.full((len(lengths), lengths.max(initial=dimensions)), float(padding))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix[:, :dimensions]


def _compute_mean(df: DataFrame, padding: float) -> np.ndarray:
    def compute_partial_sums(vectors: pa.ListArray) -> list[Columns]:
        """Return the vector count, followed by the sum of ``x - padding`` for each dimension."""
        matrix = _to_matrix(vectors, vectors.value_lengths().to_numpy().max(), padding)
        totals = np.append(len(matrix), (matrix - padding).sum(axis=0))
        return [(np.arange(len(totals)), totals)]

    totals_df = (
        map_slices(df, compute_partial_sums, "place int, total double")
        .groupBy("place")
        .sum("total")
    )
    count, *totals = [
        total for _, total in totals_df.orderBy("place").head(MAX_DIMENSIONS + 2)
    ] or [1]
    if len(totals) > MAX_DIMENSIONS:
        raise ValueError(f"A vector has more than {MAX_DIMENSIONS} dimensions")
    return np.array(totals) / count + padding


def _sum_centred_outer_products(
    origin: np.ndarray, padding: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the upper triangle of a partition's summed outer products. An appended 1 also gives the sums and count."""
    products = np.zeros((len(origin) + 1, len(origin) + 1))
    for batch in batches:
        centred = np.column_stack(
            [_to_matrix(batch[0], len(origin), padding) - origin, np.ones(len(batch))]
        )
        products += centred.T @ centred
    flat_idx = np.flatnonzero(np.triu(products))
    yield pa.record_batch(
        {"cell": flat_idx.astype(np.int32), "product": products.flat[flat_idx]}
    )


def _project(
    origin: np.ndarray,
    offset: np.ndarray,
    padding: float,
    axes: np.ndarray,
    vectors: pa.Array,
) -> Columns:
    whitened = (_to_matrix(vectors, len(origin), padding) - origin - offset) @ axes
    return [
        pa.ListArray.from_arrays(
            np.arange(len(vectors) + 1) * axes.shape[1], whitened.ravel()
        )
    ]
