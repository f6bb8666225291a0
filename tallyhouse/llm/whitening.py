"""PCA whitening: project embeddings onto their principal axes and scale to unit variance.

The covariance matrix is never formed, since that would square the condition number. Instead, each
task reduces its centred rows block by block to a triangular R factor, and the factors are merged by
tree reduction (tall-skinny QR). Only the final dimension-by-dimension factor is collected, and
``bidiagonal`` computes its singular values and right singular vectors.

A vector is invalid if it is null or empty, contains a null or non-finite element, or does not have
the most common length (ties go to the longest). Invalid vectors are excluded from fitting and
transform to null. Rows are not deduplicated. Zero-variance directions are dropped, so empty or
constant input yields no components. Components with equal variance get orthogonal directions.
Other columns are preserved regardless of name.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.bidiagonal import EPSILON, right_singular_pairs
from tallyhouse.llm.tasks import Columns, keep, map_groups, map_partitions
from tallyhouse.scratch import stage_result
from tallyhouse.shipping import ship_package

# Memory budget per merge task. Each merges as many R factors as fit, with a minimum fan-in of two.
MERGE_BYTES = 32 * 2**20


@dataclass(frozen=True, eq=False)
class Whitening:
    """A whitening model fitted on ``count`` vectors. Holds their ``mean``, all component
    ``variances`` in descending order, and the leading ``directions`` as unit column vectors.
    """

    count: int
    mean: np.ndarray
    variances: np.ndarray
    directions: np.ndarray

    @property
    def components(self) -> int:
        return self.directions.shape[1]

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances[: self.components] / self.variances.sum()

    def apply(
        self, df: DataFrame, column: str = "embedding", to: str | None = None
    ) -> DataFrame:
        """Whiten the vectors in ``column``, replacing it unless ``to`` names an output column."""
        ship_package(df.sparkSession)
        mean, num_components = self.mean, self.components
        projection = self.directions / np.sqrt(self.variances[:num_components])

        def project(vectors: pa.Array) -> pa.Array:
            whitened = (_as_matrix(vectors.drop_null(), len(mean)) - mean) @ projection
            ends = num_components * np.cumsum(
                vectors.is_valid().to_numpy(zero_copy_only=False)
            )
            offsets = pa.array(np.append(0, ends), pa.int32())
            return pa.ListArray.from_arrays(
                offsets, whitened.ravel(), mask=vectors.is_null()
            )

        vector = F.col(column).cast("array<double>")
        valid_vector = F.when(is_finite(vector) & (F.size(vector) == len(mean)), vector)
        return df.withColumn(
            to or column, F.arrow_udf(project, "array<double>")(valid_vector)
        )

    def identity_error(self, df: DataFrame, column: str = "embedding") -> float:
        """Return the largest elementwise deviation of the whitened covariance from the identity."""
        whitened = keep(self.apply(df.select(column), column))
        count, _, factor = centred_factor(whitened, column)
        return float(
            np.abs(factor.T @ factor / max(count, 1) - np.eye(len(factor))).max(
                initial=0
            )
        )


def fit_whitening(
    df: DataFrame, column: str = "embedding", components: int | None = None
) -> Whitening:
    """Fit on all valid vectors in a stored table, keeping up to ``components`` (default: all)."""
    count, mean, factor = centred_factor(df, column)
    singular_values, directions = right_singular_pairs(factor, components or len(mean))
    # Variation below the floating-point precision of the vectors is rounding noise.
    rank = np.count_nonzero(
        singular_values > EPSILON * np.linalg.norm(mean) * math.sqrt(count)
    )
    return Whitening(
        count, mean, singular_values**2 / max(count, 1), directions[:, :rank]
    )


def is_finite(vector: Column) -> Column:
    """Return whether a vector is non-empty and contains only finite numbers."""
    all_finite = F.forall(vector, lambda x: F.abs(x) < math.inf)
    return F.coalesce(all_finite & (F.size(vector) > 0), F.lit(False))


def centred_factor(
    df: DataFrame, column: str, merge_bytes: int = MERGE_BYTES
) -> tuple[int, np.ndarray, np.ndarray]:
    """Return the count and mean of the valid vectors, and their QR factor R after centring."""
    vector = F.col("vector")
    vectors = df.select(F.col(column).cast("array<double>").alias("vector"))
    vectors = vectors.filter(is_finite(vector))
    count, mean = _count_and_mean(vectors)
    if not count:
        return count, mean, np.zeros((0, 0))
    # A leading intercept column absorbs any residual mean left by rounding error.
    width, schema = 1 + len(mean), "factor binary"

    def factorise(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        centred = (_as_matrix(batch["vector"], len(mean)) - mean for batch in batches)
        yield _compute_packed_r(
            (np.insert(block, 0, 1.0, axis=1) for block in centred), width
        )

    def merge_factors(group: pa.Table) -> Columns:
        factors = (
            _unpack_r(factor.as_py(), width)
            for factor in group.sort_by("task")["factor"]
        )
        return *_compute_packed_r(factors, width), group["parent"][:1].to_pylist()

    def tree_reduce() -> DataFrame:
        factors = map_partitions(
            vectors.filter(F.size(vector) == len(mean)), factorise, schema
        )
        factors = keep(factors.withColumn("task", F.spark_partition_id()))
        fan_in = max(2, merge_bytes // (4 * width**2))
        (max_task_id,) = factors.agg(F.max("task")).first()
        while max_task_id:
            grouped = factors.withColumn("parent", F.floor(F.col("task") / fan_in))
            factors = map_groups(
                grouped, ["parent"], merge_factors, f"{schema}, task int"
            )
            max_task_id //= fan_in
        return factors

    return (
        count,
        mean,
        _unpack_r(stage_result(tree_reduce).first().factor, width)[1:, 1:],
    )


def _count_and_mean(vectors: DataFrame) -> tuple[int, np.ndarray]:
    elements = vectors.select(F.size("vector").alias("length"), F.posexplode("vector"))
    by_position = elements.groupBy("length", "pos")
    means = by_position.agg(F.count("*").alias("n"), F.avg("col").alias("mean"))
    mean_vector = F.sort_array(F.collect_list(F.struct("pos", "mean")))["mean"].alias(
        "mean"
    )
    ranked = (
        means.groupBy("n", "length")
        .agg(mean_vector)
        .orderBy("n", "length", ascending=False)
    )
    row = ranked.first()
    return (row.n, np.array(row.mean)) if row else (0, np.zeros(0))


def _as_matrix(vectors: pa.Array, dimension: int) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(len(vectors), dimension)


def _compute_packed_r(blocks: Iterable[np.ndarray], width: int) -> Columns:
    """Return one row with the packed R factor of all blocks, loading one block at a time."""
    factor = np.zeros((width, width))
    for block in blocks:
        factor = np.linalg.qr(np.vstack([factor, block]), mode="r")
    return [[factor[np.triu_indices(width)].tobytes()]]


def _unpack_r(packed: bytes, width: int) -> np.ndarray:
    factor = np.zeros((width, width))
    factor[np.triu_indices(width)] = np.frombuffer(packed)
    return factor
