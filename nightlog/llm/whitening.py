"""Whitening embeddings with distributed block matrices.

Vectors are put on a fine integer grid, so that sums are exact and copies are recognised.
Mean and covariance come from the distinct vectors (the fit list): a vector that fills a
third of the table weighs no more than any other. The centred fit list becomes a
``BlockMatrix`` whose product with its own transpose is the scatter matrix; only that matrix,
whose size depends on the dimensions alone, is decomposed on the driver. A second block
product projects all rows.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.mllib.common import callMLlibFunc
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRow, IndexedRowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nightlog.llm.tables import stored

#: Grid steps in one unit of the embedding.
GRID = 256
#: Rows and columns of a block: 8 MB at most.
BLOCK_ROWS, BLOCK_COLUMNS = 2048, 512
#: Components with a smaller share of the largest variance are rounding error.
FLAT = 1e-12

_LOW_BITS = 20


def _numbered(embeddings: DataFrame, vector: str, grid: int) -> tuple[DataFrame, int]:
    """``vec_id``, ``x`` (the vector in grid steps) and ``at`` (the row's number) of the rows
    whose vector has finite entries only and the most common length, and a bound on ``at``."""
    entries = F.col(vector).cast("array<double>")
    rows = embeddings.select(F.col("vec_id").cast("bigint").alias("vec_id"), entries.alias("v")).where(
        (F.size("v") > 0) & F.forall("v", lambda c: c.isNotNull() & (F.abs(c) < math.inf)))
    rows = stored(rows.select("vec_id", F.transform("v", lambda c: F.floor(c * grid)).alias("x"),
                              F.monotonically_increasing_id().alias("id")), "embeddings")
    lengths = rows.groupBy(F.size("x").alias("length")).count()
    common = lengths.agg(F.max_by("length", F.struct("count", "length")).alias("length"), F.sum("count").alias("rows")).first()
    task = F.shiftright("id", 33)
    # One row per task that wrote rows, so this window stays small.
    before = Window.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy(task.alias("task")).count().select("task", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    place = F.col("start") + F.col("id").bitwiseAND((1 << 33) - 1)
    numbered = rows.where(F.size("x") == F.lit(common.length)).withColumn("task", task).join(starts, "task")
    return numbered.select("vec_id", "x", place.alias("at")), common.rows or 0


def _totals(fit: DataFrame) -> tuple[int, list[int]]:
    """The number of vectors and their exact sum per dimension. High and low bits are added
    apart, so that neither sum overflows."""
    entries = fit.select(F.posexplode("x").alias("dimension", "c"))
    sums = entries.groupBy("dimension").agg(F.count("c").alias("n"), F.sum(F.shiftright("c", _LOW_BITS)).alias("high"),
                                            F.sum(F.col("c").bitwiseAND((1 << _LOW_BITS) - 1)).alias("low"))
    rows = sums.orderBy("dimension").collect()
    return rows[0].n if rows else 0, [(r.high << _LOW_BITS) + r.low for r in rows]


def _blocks(rows: DataFrame, mean: list[float], height: int) -> BlockMatrix:
    """The centred vectors of ``rows``, row ``at`` of a matrix of ``height`` rows; rows that
    are absent count as zeros."""
    centred = F.zip_with("x", F.lit(mean), lambda c, m: c.cast("double") - m)
    vectors = MLUtils.convertVectorColumnsFromML(rows.select("at", array_to_vector(centred).alias("v")), "v")
    return IndexedRowMatrix(vectors, height, len(mean)).toBlockMatrix(BLOCK_ROWS, BLOCK_COLUMNS)


def _product_with_itself(matrix: BlockMatrix, tasks: int) -> np.ndarray:
    """``matrix`` transposed times ``matrix``. Its few blocks are sums over all row blocks;
    ``tasks`` of them add up a part each."""
    wrapped = matrix.transpose()._java_matrix_wrapper
    product = wrapped.call("multiply", matrix._java_matrix_wrapper._java_model, tasks)
    return BlockMatrix(product, BLOCK_COLUMNS, BLOCK_COLUMNS).toLocalMatrix().toArray()


def _projected(rows: DataFrame, mean: list[float], height: int, directions: np.ndarray) -> DataFrame:
    """``at`` and ``whitened``, the product of each centred vector with ``directions``."""
    context = rows.sparkSession.sparkContext
    right = IndexedRowMatrix(context.parallelize([IndexedRow(i, d) for i, d in enumerate(directions)], 1),
                             *directions.shape).toBlockMatrix(BLOCK_COLUMNS, BLOCK_COLUMNS)
    product = _blocks(rows, mean, height).multiply(right).toIndexedRowMatrix()
    found = callMLlibFunc("getIndexedRows", product._java_matrix_wrapper._java_model)
    return found.select(F.col("index").alias("at"), vector_to_array("vector").alias("whitened"))


def _deviation(total: list[int], n: int) -> Column:
    """Sum over dimensions of ``(n * x - total)`` squared; null if a step leaves 64 bits."""
    fits = all(-(1 << 63) <= s < 1 << 63 for s in total)
    if not fits:
        return F.lit(None).cast("bigint")
    apart = F.zip_with("x", F.lit(total), lambda c, s: F.try_subtract(F.try_multiply(c, F.lit(n)), s.cast("bigint")))
    return F.aggregate(apart, F.lit(0).cast("bigint"), lambda sum_, d: F.try_add(sum_, F.try_multiply(d, d)))


def whiten(embeddings: DataFrame, components: int = 4, vector: str = "embedding", grid: int = GRID) -> DataFrame:
    """Coordinates of each vector on the main components, uncorrelated and of variance 1.

    ``embeddings`` has ``vec_id`` and ``vector`` (an array of numbers). Entries are rounded
    down to whole steps of ``1 / grid``. Rows whose vector is missing, empty, of another length
    than most, or holds a missing or non-finite entry are left out; repeated rows all get their
    result but count once in the fit. Result: ``vec_id``; ``n``, the distinct vectors;
    ``deviation``, the exact squared distance from the mean, times the square of ``n``, in grid
    steps (null beyond 64 bits); ``whitened`` and ``explained``, the coordinate and the share
    of the total variance for each component, by falling variance (fewer than ``components``
    if the vectors vary in fewer directions, or none); ``identity_error``, the largest
    deviation of the whitened covariance from the identity.
    """
    spark = embeddings.sparkSession
    rows, height = _numbered(embeddings, vector, grid)
    fit = stored(rows.groupBy("x").agg(F.min("at").alias("at")), "distinct")
    n, total = _totals(fit)
    if not n:
        return spark.createDataFrame([], "vec_id bigint, n bigint, deviation bigint, whitened array<double>, "
                                         "explained array<double>, identity_error double")
    mean = [s / n for s in total]
    covariance = _product_with_itself(_blocks(fit, mean, height), int(spark.conf.get("spark.sql.shuffle.partitions"))) / n
    variances, axes = np.linalg.eigh((covariance + covariance.T) / 2)
    chosen = [k for k in np.argsort(-variances)[:components] if variances[k] > FLAT * max(variances.max(), 1.0)]
    share = [float(variances[k] / np.trace(covariance)) for k in chosen]
    found = rows.select("vec_id", "at", F.lit(n).cast("bigint").alias("n"), _deviation(total, n).alias("deviation"))
    if not chosen:
        none = F.array().cast("array<double>")
        return found.select("vec_id", "n", "deviation", none.alias("whitened"), none.alias("explained"),
                            F.lit(0.0).alias("identity_error"))
    projected = stored(_projected(rows, mean, height, axes[:, chosen] / np.sqrt(variances[chosen])), "projected")
    pairs = [(i, j) for i in range(len(chosen)) for j in range(i + 1)]
    spread = projected.join(fit.select("at"), "at", "left_semi").agg(
        *[F.covar_pop(F.get("whitened", F.lit(i)), F.get("whitened", F.lit(j))) for i, j in pairs]).first()
    error = max(abs(c - (i == j)) for c, (i, j) in zip(spread, pairs, strict=True))
    return found.join(projected, "at").select("vec_id", "n", "deviation", "whitened", F.lit(share).alias("explained"),
                                              F.lit(float(error)).alias("identity_error"))
