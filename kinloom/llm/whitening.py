"""Whitening of vectors: projected on their principal axes and scaled to unit variance.

The centred rows become the blocks of a distributed matrix. Its transpose times itself is the scatter matrix, which
has one row and column per dimension and is decomposed on the driver. The distributed matrix times
the whitening matrix made from it projects all rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.mllib.common import callMLlibFunc
from pyspark.mllib.linalg import Matrices
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinloom.session import written

BLOCK_ROWS, BLOCK_COLUMNS = 4096, 1024
# Pairs of blocks that one task multiplies for the scatter matrix, on average.
BLOCKS_A_TASK = 8
# Axes with less than this share of the greatest variance have none but rounding errors.
NO_VARIANCE = 1e-12
RESULT = "id {id}, n long, deviation long, whitened array<double>, explained array<double>, identity_error double"


def _numbered(vectors: DataFrame) -> tuple[DataFrame, int]:
    """The vectors, stored, with a gapless ``index`` from 0, and how many there are.

    Rows are numbered where they are written; one count per writing task then gives each task's first number.
    """
    stored = written(vectors.withColumn("_at", F.monotonically_increasing_id()), "vectors")
    task = F.shiftright("_at", 33)
    counts = stored.groupBy(task.alias("_task")).count().orderBy("_task").collect()
    ends = np.cumsum([0] + [c["count"] for c in counts]).tolist()
    starts = vectors.sparkSession.createDataFrame([(c["_task"], s) for c, s in zip(counts, ends)], "_task long, _start long")
    index = F.col("_start") + F.col("_at").bitwiseAND((1 << 33) - 1)
    return stored.join(F.broadcast(starts), task == F.col("_task")).select("id", "vector", index.alias("index")), ends[-1]


def _product(left: BlockMatrix, right: BlockMatrix, splits: int = 1) -> BlockMatrix:
    """left times right; ``splits`` tasks share the sums that make up one block of the result."""
    found = left._java_matrix_wrapper.call("multiply", right._java_matrix_wrapper._java_model, splits)
    return BlockMatrix(found, left.rowsPerBlock, right.colsPerBlock)


def _block_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(index, whitened) for each row of matrix blocks, which arrive as (blockIndex, subMatrix)."""
    for batch in batches:
        for at, block in zip(batch.column(0).to_pylist(), batch.column(1)):
            values = block["values"].values.to_numpy(zero_copy_only=False)
            n, k = block["numRows"].as_py(), block["numCols"].as_py()
            rows = values.reshape(n, k) if block["isTransposed"].as_py() else values.reshape(k, n).T
            first = next(iter(at.values())) * BLOCK_ROWS
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(first, first + n)), pa.FixedSizeListArray.from_arrays(
                pa.array(np.ascontiguousarray(rows).ravel()), k).cast(pa.list_(pa.float64()))], ["index", "whitened"])


def _squares(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The task's share of the sum of all rows' outer products with themselves, flattened."""
    total = 0
    for batch in batches:
        if batch.num_rows:
            rows = batch.column(0).flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)
            total = total + rows.T @ rows
    if np.ndim(total):
        yield pa.RecordBatch.from_arrays([pa.array([total.ravel()])], ["squares"])


def whiten(vectors: DataFrame, components: int = 32) -> DataFrame:
    """Each row of ``vectors`` (id, vector of whole numbers) in the coordinates of the first ``components`` axes.

    ``whitened`` has one entry per axis, by falling variance: the centred vector projected on the axis, over the standard
    deviation. ``explained`` is each axis' share of the total variance. ``deviation`` is the exact sum over dimensions of
    (n * entry - sum of all rows' entries) squared, NULL where that exceeds 64 bits. ``identity_error`` is the largest
    absolute difference between the covariance of ``whitened`` and the identity matrix.

    Vectors must be complete and of one length. Repeated rows and ids, and NULL ids, count and return as rows of their
    own; other columns are ignored. Axes without variance are left out, so equal vectors have an
    empty ``whitened``, and an empty table gives an empty one.
    """
    spark = vectors.sparkSession
    rows, n = _numbered(vectors.select("id", F.col("vector").cast("array<bigint>").alias("vector")))
    schema = RESULT.format(id=vectors.schema["id"].dataType.simpleString())
    if not n:
        return spark.createDataFrame([], schema)
    sums = [s for _, s in sorted(rows.select(F.posexplode("vector")).groupBy("pos").agg(F.sum("col")).collect())]
    width, count = len(sums), F.lit(n).cast("long")
    away = F.zip_with("vector", F.lit(sums).cast("array<bigint>"), lambda v, s: count * v - s)
    square = lambda d: d.cast("decimal(19,0)") * d.cast("decimal(19,0)")
    deviation = F.aggregate(away, F.lit(0).cast("decimal(38,0)"), lambda a, d: (a + square(d)).cast("decimal(38,0)"))
    centred = rows.select("index", array_to_vector(F.transform(away, lambda d: d / count)).alias("vector"))

    matrix = IndexedRowMatrix(MLUtils.convertVectorColumnsFromML(centred, "vector"), n, width).toBlockMatrix(
        BLOCK_ROWS, min(width, BLOCK_COLUMNS))
    splits = -(-n // (BLOCK_ROWS * BLOCKS_A_TASK))
    covariance = _product(matrix.transpose(), matrix, splits).toLocalMatrix().toArray() / n
    variance, axes = np.linalg.eigh(covariance)
    order = [i for i in np.argsort(-variance)[:components] if variance[i] > NO_VARIANCE * variance.max()]
    explained = (variance[order] / np.trace(covariance)).tolist() if order else []
    facts = rows.select("index", "id", count.alias("n"), deviation.try_cast("long").alias("deviation"))
    if not order:
        none = F.lit([]).cast("array<double>")
        return facts.select("id", "n", "deviation", none.alias("whitened"), none.alias("explained"), F.lit(0.0).alias("identity_error"))

    scale = axes[:, order] / np.sqrt(variance[order])
    parts = [((i, 0), Matrices.dense(len(part), len(order), part.ravel("F"))) for i, part in enumerate(
        np.split(scale, range(matrix.colsPerBlock, width, matrix.colsPerBlock)))]
    scaled = BlockMatrix(spark.sparkContext.parallelize(parts, 1), matrix.colsPerBlock, len(order))
    blocks = callMLlibFunc("getMatrixBlocks", _product(matrix, scaled)._java_matrix_wrapper._java_model)
    whitened = written(blocks.mapInArrow(_block_rows, "index long, whitened array<double>"), "whitened")

    squares = whitened.select("whitened").mapInArrow(_squares, "squares array<double>")
    sums = sorted(squares.select(F.posexplode("squares")).groupBy("pos").agg(F.sum("col")).collect())
    error = np.abs(np.reshape([s for _, s in sums], (len(order), -1)) / n - np.eye(len(order))).max()
    return facts.join(whitened, "index").select("id", "n", "deviation", "whitened", F.lit(explained).alias("explained"),
                                                F.lit(float(error)).alias("identity_error"))
