"""PCA whitening: project embeddings onto their leading principal components and scale each to unit variance.

The first pass computes the mean and the second the covariance of the centred vectors, which avoids losing precision
to a large common offset. Tasks emit only partial sums, so no vectors are shuffled. The size of the covariance matrix
depends only on the dimension; its eigenpairs are computed by :mod:`~skyledger.llm.feast`.

A vector is valid if it is non-null, non-empty and contains only finite values. If valid vectors differ in length,
only those of the most common length are used, with ties going to the greater length.
"""

import io
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    from_json,
    get,
    lit,
    posexplode,
    struct,
    try_add,
    try_multiply,
    try_subtract,
    zip_with,
)

from skyledger.folders import HadoopPath, materialize, persisted, quoted
from skyledger.llm.batches import (
    to_list_array,
    map_batches,
    lengths_to_offsets,
    slice_batches,
    with_computed_columns,
)
from skyledger.llm.feast import leading_eigenpairs

# A covariance matrix of this dimension takes 128 MB in each task and in the eigensolver.
MAX_DIMENSIONS = 4096
_SLICE_ENTRIES = 2**20


@dataclass(frozen=True)
class Moments:
    """Count, sums, mean and population covariance of the valid vectors."""

    count: int
    sums: np.ndarray
    mean: np.ndarray
    covariance: np.ndarray

    def __add__(self, other: "Moments") -> "Moments":
        """Merge two sets of moments, allowing incremental updates as a corpus grows (Chan et al., 1979)."""
        if not (self.count and other.count):
            return self if self.count else other
        if len(self.mean) != len(other.mean):
            raise ValueError(
                f"vectors of {len(self.mean)} and of {len(other.mean)} dimensions have no common moments"
            )
        count = self.count + other.count
        delta = other.mean - self.mean
        w_self = self.count / count
        w_other = other.count / count
        covariance = (
            w_self * self.covariance
            + w_other * other.covariance
            + w_self * w_other * np.outer(delta, delta)
        )
        return Moments(
            count, self.sums + other.sums, self.mean + w_other * delta, covariance
        )


@dataclass(frozen=True)
class Whitening:
    """A fitted whitening model. ``components`` holds unit column vectors, ordered by descending ``variances``."""

    moments: Moments
    variances: np.ndarray
    components: np.ndarray

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / np.trace(self.moments.covariance)

    def save(self, file: HadoopPath) -> None:
        """Save the model to a new file so that later runs use the same components and signs."""
        buffer = io.BytesIO()
        np.savez(
            buffer,
            **vars(self.moments),
            variances=self.variances,
            components=self.components,
        )
        file.write_bytes(buffer.getvalue())

    @classmethod
    def load(cls, file: HadoopPath) -> "Whitening":
        with np.load(io.BytesIO(file.read_bytes())) as saved:
            stats = Moments(
                int(saved["count"]), saved["sums"], saved["mean"], saved["covariance"]
            )
            return cls(stats, saved["variances"], saved["components"])


def _as_doubles(column: str) -> Column:
    return col(quoted(column)).cast("array<double>")


def _select_valid_vectors(
    vectors: pa.Array, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the valid vectors of length ``size``, and a matrix with those vectors as rows."""
    is_valid = pc.list_value_length(vectors).fill_null(0).to_numpy() == size
    matrix = (
        vectors.filter(is_valid)
        .flatten()
        .to_numpy(zero_copy_only=False)
        .reshape(is_valid.sum(), size)
    )
    is_finite = np.isfinite(matrix).all(axis=1) & (size > 0)
    is_valid[np.flatnonzero(is_valid)[~is_finite]] = False
    return is_valid, matrix[is_finite]


def _count_and_sums(vectors: DataFrame) -> tuple[int, np.ndarray]:
    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in slice_batches(batches, "vector", _SLICE_ENTRIES):
            for size in (
                pc.list_value_length(chunk["vector"]).drop_null().unique().to_pylist()
            ):
                if len(matrix := _select_valid_vectors(chunk["vector"], size)[1]):
                    columns = (
                        np.full(size, size),
                        np.arange(size),
                        np.full(size, len(matrix)),
                        matrix.sum(axis=0),
                    )
                    yield pa.record_batch(list(columns), ["size", "at", "count", "sum"])

    partial = map_batches(
        vectors, compute_partial_sums, "size long, at long, count long, sum double"
    )
    with persisted(
        partial.groupBy("size", "at").agg(
            F.sum("count").alias("count"), F.sum("sum").alias("sum")
        )
    ) as sums:
        count, size = sums.agg(F.max(struct("count", "size"))).first()[0] or (0, 0)
        if size > MAX_DIMENSIONS:
            raise ValueError(
                f"vectors have {size} dimensions, of which {MAX_DIMENSIONS} can be whitened"
            )
        return (
            count,
            sums.filter(col("size") == size).toArrow().sort_by("at")["sum"].to_numpy(),
        )


def moments(df: DataFrame, column: str = "embedding") -> Moments:
    """Compute the moments of the valid vectors in ``column``, including duplicates. Empty input gives a count of 0."""
    vectors = df.select(_as_doubles(column).alias("vector"))
    count, sums = _count_and_sums(vectors)
    size, mean = len(sums), sums / max(count, 1)

    def sum_products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        products = np.zeros((size, size + 1))
        for chunk in slice_batches(batches, "vector", _SLICE_ENTRIES):
            centred = _select_valid_vectors(chunk["vector"], size)[1] - mean
            products[:, :size] += centred.T @ centred
            products[:, size] += centred.sum(axis=0)
        indices = np.flatnonzero(np.triu(products))
        yield pa.record_batch(
            [indices.astype(np.int32), products.ravel()[indices]], ["cell", "product"]
        )

    upper = np.zeros((size, size + 1))
    if count:
        cells = (
            map_batches(vectors, sum_products, "cell int, product double")
            .groupBy("cell")
            .sum("product")
            .toArrow()
        )
        upper.flat[cells[0].to_numpy()] = cells[1].to_numpy() / count
    # The mean of the centred vectors corrects the rounding error in the first-pass mean.
    cov_upper = upper[:, :size]
    residual = upper[:, size]
    return Moments(
        count,
        sums,
        mean + residual,
        cov_upper + np.triu(cov_upper, 1).T - np.outer(residual, residual),
    )


def fit_whitening(
    df: DataFrame, n_components: int | None = None, column: str = "embedding"
) -> Whitening:
    """Fit the top ``n_components`` principal components of the valid vectors, by default one per dimension.

    Components with numerically zero variance cannot be scaled and are dropped, so fewer than two distinct vectors
    give no components. Components with equal variance form an arbitrary orthonormal basis of their eigenspace.
    """
    return fit_whitening_from_moments(moments(df, column), n_components)


def fit_whitening_from_moments(
    stats: Moments, n_components: int | None = None
) -> Whitening:
    """Like :func:`fit_whitening`, but from precomputed moments, e.g. a saved model's merged with those of new data."""
    size = len(stats.sums)
    if not np.isfinite(stats.covariance).all():
        raise OverflowError("the covariance of these vectors exceeds double precision")
    if not size or n_components == 0:
        return Whitening(stats, np.zeros(0), np.zeros((size, 0)))
    variances, eigenvectors = leading_eigenpairs(stats.covariance, n_components or size)
    # Allow for rounding error in both the products and the mean.
    tolerance = 16 * np.finfo(float).eps
    has_variance = variances > tolerance * size * variances[0] + np.sum(
        (tolerance * stats.mean) ** 2
    )
    return Whitening(stats, variances[has_variance], eigenvectors[:, has_variance])


def whiten(
    df: DataFrame,
    model: Whitening,
    column: str = "embedding",
    output_col: str = "whitened",
    keep_vectors: bool = True,
) -> DataFrame:
    """Add ``output_col``: each vector centred, projected onto the components and divided by their standard deviations.

    The result is null for vectors that are invalid or do not match the model's dimension. All rows are preserved, and
    an existing ``output_col`` is replaced. No shuffle is needed.
    """
    broadcast = df.sparkSession.sparkContext.broadcast(
        (model.moments.mean, model.components / np.sqrt(model.variances))
    )

    def project(vectors: pa.Array) -> list[pa.Array]:
        mean, projection = broadcast.value
        is_valid, matrix = _select_valid_vectors(vectors, len(mean))
        projected = (matrix - mean) @ projection
        list_array = to_list_array(
            projected.ravel(),
            lengths_to_offsets(np.full(len(projected), projection.shape[1])),
        )
        return [list_array.take(pa.array(is_valid.cumsum() - 1, mask=~is_valid))]

    drop_cols = () if keep_vectors else (column,)
    return with_computed_columns(
        df,
        _as_doubles(column),
        project,
        f"{quoted(output_col)} array<double>",
        drop_cols,
        _SLICE_ENTRIES,
    )


def identity_error(df: DataFrame, column: str = "whitened") -> float:
    """Return the maximum absolute difference between the vectors' covariance matrix and the identity matrix."""
    covariance = moments(df, column).covariance
    return float(np.abs(covariance - np.eye(len(covariance))).max(initial=0))


def _sum_squared_deviations(stats: Moments) -> Column:
    """Sum ``(n * x - S) ** 2`` as integers, giving null on 64-bit overflow. The sums S are exact below 2 ** 53."""
    sums = from_json(lit(str([int(total) for total in stats.sums])), "array<long>")
    deviations = zip_with(
        "x",
        sums,
        lambda x, total: try_subtract(try_multiply(x, lit(stats.count)), total),
    )
    return aggregate(
        deviations, lit(0).cast("long"), lambda acc, x: try_add(acc, try_multiply(x, x))
    )


def build_component_report(
    df: DataFrame, n_components: int, column: str = "embedding"
) -> DataFrame:
    """Whiten integer vectors and return one row per valid vector and ``component`` (1-based).

    Each row has ``vec_id``, ``whitened``, ``n`` (number of valid vectors), ``deviation`` (n squared times the squared
    distance from the mean), ``explained`` (the component's explained variance ratio) and the overall
    :func:`identity_error`. Duplicate rows are included in both the fit and the output. Other columns are ignored.
    """
    vectors = materialize(df.select("vec_id", col(quoted(column)).alias("x")))
    model = fit_whitening(vectors, n_components, column="x")
    deviation_df = vectors.withColumn(
        "deviation", _sum_squared_deviations(model.moments)
    )
    whitened_df = materialize(
        whiten(deviation_df, model, column="x", keep_vectors=False)
    )
    return whitened_df.select("vec_id", "deviation", posexplode("whitened")).select(
        "vec_id",
        (col("pos") + 1).alias("component"),
        lit(model.moments.count).cast("long").alias("n"),
        "deviation",
        col("col").alias("whitened"),
        get(lit(model.explained.tolist()).cast("array<double>"), "pos").alias(
            "explained"
        ),
        lit(identity_error(whitened_df)).alias("identity_error"),
    )
