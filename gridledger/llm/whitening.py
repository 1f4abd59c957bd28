"""Whitening of embeddings: uncorrelated components of variance one, by falling share of the variance.

The centred vectors are rows of a distributed block matrix.  Its transpose times itself gives the
scatter of the components, whose eigenvectors are found on the driver (one row and column for each
component of a vector, however many vectors there are); a second product projects the rows on them.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.mllib.common import callMLlibFunc
from pyspark.mllib.linalg import Matrices
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridledger.llm.numbering import numbered
from gridledger.llm.vectors import embeddings

COMPONENTS = 16
SCALE, SHIFT = 64, 1_000_000  # fixed-point form of a component: floor(64 * x) + 1,000,000
LIMIT = float(1 << 33)  # so that sums over a billion vectors stay exact
CELLS = 1 << 18  # numbers in a block
FLAT = 1e-12  # share of the largest variance below which a component counts as constant


def fixed_point(vector: Column, width: int) -> Column:
    """A vector as ``width`` whole numbers; missing components count as zeros, huge ones as the limit."""
    def place(k: Column) -> Column:
        scaled = F.coalesce(F.get(vector, k).cast("double"), F.lit(0.0)) * SCALE
        return F.floor(F.greatest(F.least(scaled, F.lit(LIMIT)), F.lit(-LIMIT))) + SHIFT

    return F.transform(F.sequence(F.lit(0), F.lit(width - 1)), place)


def block_matrix(rows: DataFrame, count: int, width: int) -> BlockMatrix:
    """Rows of ``place`` (0 to ``count`` - 1) and ``centred`` (array of doubles) as a matrix of blocks."""
    vectors = rows.select("place", array_to_vector("centred").alias("vector"))
    indexed = IndexedRowMatrix(MLUtils.convertVectorColumnsFromML(vectors, "vector"), count, width)
    return indexed.toBlockMatrix(max(1, CELLS // width), width)


def gram(matrix: BlockMatrix, tasks: int) -> np.ndarray:
    """The matrix's transpose times the matrix.

    The result is one small block, so the long dimension is split: every task multiplies some of the
    row blocks, and only their small products are added up.  (Python's ``multiply`` lacks that choice.)
    """
    turned = matrix.transpose()
    splits = max(1, min(tasks, -(-matrix.numRows() // matrix.rowsPerBlock)))
    product = turned._java_matrix_wrapper.call("multiply", matrix._java_matrix_wrapper._java_model, splits)
    return BlockMatrix(product, turned.rowsPerBlock, matrix.colsPerBlock).toLocalMatrix().toArray()


def projected(spark: SparkSession, matrix: BlockMatrix, axes: np.ndarray) -> BlockMatrix:
    """The matrix's rows, projected on the columns of ``axes``."""
    height, width = axes.shape
    block = ((0, 0), Matrices.dense(height, width, axes.ravel(order="F")))
    small = BlockMatrix(spark.sparkContext.parallelize([block], 1), height, width, height, width)
    return matrix.multiply(small)


def whitened(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """``vec_id, component, n, deviation, whitened, explained, identity_error`` for every row and component.

    Vectors are taken in fixed-point form (``fixed_point``), and each distinct one counts once (``n`` of
    them) for means, variances and axes; all rows are projected, repeated ones and those without an id too.
    ``deviation`` is the exact sum over a vector's components of (n * x - sum)^2, null where that does
    not fit a long.  ``explained`` is a component's share of all variance.  ``identity_error`` says how far
    the covariance of the whitened vectors is from the identity matrix at most.

    Components come by falling variance, at most as many as a vector has.  Constant ones can't be scaled
    to variance one and are left out, so a table of equal vectors gives no rows, and neither does an empty one.
    """
    spark = vectors.sparkSession
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    width = vectors.agg(F.max(F.size("vector"))).first()[0] or 0
    layout = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    if not width:
        return spark.createDataFrame([], layout)
    rows = numbered(vectors.select("vec_id", fixed_point(F.col("vector"), width).alias("x")), "place")
    fit = numbered(rows.select("x").distinct(), "place")
    count, *sums = fit.agg(F.count("*"), *[F.sum(F.get("x", F.lit(k))) for k in range(width)]).first()
    total = F.array(*map(F.lit, sums))
    apart = F.zip_with("x", total, lambda x, whole: x * count - whole)  # exact, n times too large

    def matrix(frame: DataFrame, size: int) -> BlockMatrix:
        return block_matrix(frame.select("place", F.transform(apart, lambda d: d / F.lit(float(count))).alias("centred")), size, width)

    fitted = matrix(fit, count)
    scatter = gram(fitted, tasks) / count
    variances, axes = np.linalg.eigh(scatter)
    order = np.argsort(-variances)[:components]
    order = order[variances[order] > FLAT * max(variances.max(), 0.0)]
    if not len(order):
        return spark.createDataFrame([], layout)
    scaled = axes[:, order] / np.sqrt(variances[order])
    error = float(np.abs(gram(projected(spark, fitted, scaled), tasks) / count - np.eye(len(order))).max())
    shares = [float(share) for share in variances[order] / np.trace(scatter)]

    white = projected(spark, matrix(rows, rows.count()), scaled).toIndexedRowMatrix()
    # As a DataFrame; the matrix's own ``rows`` would pass every row through Python.
    values = MLUtils.convertVectorColumnsToML(callMLlibFunc("getIndexedRows", white._java_matrix_wrapper._java_model), "vector")
    values = values.select(F.col("index").alias("place"), vector_to_array("vector").alias("values"))
    wide = "decimal(38,0)"
    deviation = F.aggregate(apart, F.lit(0).cast(wide), lambda whole, d: (whole + d.cast(wide) * d.cast(wide)).cast(wide))
    named = rows.select("place", "vec_id", deviation.try_cast("long").alias("deviation"))
    return named.join(values, "place").select("vec_id", "deviation", F.posexplode("values").alias("at", "whitened")).select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(count).cast("long").alias("n"), "deviation", "whitened",
        F.get(F.array(*map(F.lit, shares)), F.col("at")).alias("explained"), F.lit(error).alias("identity_error"))


def whitened_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The embeddings table's vectors in their sixteen strongest whitened components."""
    return whitened(embeddings(spark, tables_dir))
