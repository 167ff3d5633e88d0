"""Whiten vectors: project them on the largest components of their covariance, each scaled to variance one.

Entries are brought to whole numbers, ``floor(256 * entry)``, so that all sums are exact. The
fit counts every distinct vector once; many copies of one vector don't turn the components.
Tasks add up products of entries over their part of the vectors, and Spark sums those per cell.
What reaches the driver depends on the number of dimensions only. The characteristic
polynomial is worked out modulo one prime per row of a Spark table.

Defined cases: a vector that is null or holds null or non-finite entries takes no part and has no
result. Vectors shorter than the longest are filled up with zeros; in the fit, such a vector and
one that holds these zeros itself count as two. Directions in which the vectors don't differ are no
components, so a table of equal vectors has none and no result rows. Repeated rows each have their result. An entry beyond the range of a long counts as the end of that range.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiffin.llm.exact_spectrum import (coefficient_bits, combine, eigenvectors, largest_roots, polynomial_modulo,
                                       primes_for)
from tiffin.llm.tables import stored

COMPONENTS, SCALE = 4, 256
_LIMB_BITS, _SUM_BITS = 16, 48
_ROWS_AT_ONCE = 4096
_LARGEST = (1 << 63) - 1


@dataclass(frozen=True)
class Whitener:
    """What whitening needs: ``count`` distinct vectors with their ``sums`` per dimension, and the unit ``components`` as rows.

    ``roots`` are the eigenvalues of the covariance times ``count`` squared; ``explained``, their shares of all.
    """

    count: int
    sums: list[int]
    components: np.ndarray
    roots: list[float]
    explained: list[float]


def whole_numbers(vectors: DataFrame) -> DataFrame:
    """``vectors`` without unusable rows, with ``x``, the entries as whole numbers, in place of ``embedding``."""
    odd = F.exists("embedding", lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf")))
    x = F.transform("embedding", lambda c: F.floor(c.cast("double") * SCALE))
    return vectors.filter(F.col("embedding").isNotNull() & ~odd).withColumn("x", x).drop("embedding")


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """The vectors of a list column as rows, filled up with zeros."""
    lengths = np.diff(column.offsets.to_numpy())
    filled = np.zeros((len(column), width), dtype=np.int64)
    filled[np.arange(width) < lengths[:, None]] = column.flatten().to_numpy()
    return filled


def products(x: np.ndarray) -> np.ndarray:
    """``x.T @ x`` in exact whole numbers of any size, by floating-point products of 16-bit limbs."""
    sign, rest, limbs = np.sign(x), np.abs(np.maximum(x, -_LARGEST)), []
    while rest.any():
        limbs.append((sign * (rest & (1 << _LIMB_BITS) - 1)).astype(np.float64))
        rest = rest >> _LIMB_BITS
    total = np.zeros((x.shape[1], x.shape[1]), dtype=object)
    for i, left in enumerate(limbs):
        for j, right in enumerate(limbs):
            total = total + ((left.T @ right).astype(np.int64).astype(object) << _LIMB_BITS * (i + j))
    return total


def _partial_sums(width: int):
    """Per cell of the table of products, this task's sum, cut into limbs so that no sum of them overflows."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width + 1, width + 1), dtype=object)
        for batch in batches:
            for start in range(0, batch.num_rows, _ROWS_AT_ONCE):
                x = _matrix(batch.column("x").slice(start, _ROWS_AT_ONCE), width)
                total = total + products(np.column_stack((np.ones(len(x), dtype=np.int64), x)))
        rows = []
        for i, j in zip(*np.triu_indices(width + 1)):
            value, limb = int(total[i, j]), 0
            while value:
                value, low = (0, value) if abs(value) < 1 << _SUM_BITS else divmod(value, 1 << _SUM_BITS)
                rows.append((int(i), int(j), limb, low))
                limb += 1
        yield pa.RecordBatch.from_arrays([pa.array([r[c] for r in rows], t) for c, t in
                                          enumerate((pa.int32(), pa.int32(), pa.int32(), pa.int64()))],
                                         names=["i", "j", "limb", "value"])
    return run


def _residues(matrix: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            primes = batch.column("prime").to_pylist()
            yield pa.RecordBatch.from_arrays([batch.column("prime"), pa.array(
                [polynomial_modulo(matrix, p).tolist() for p in primes], pa.list_(pa.int64()))], names=["prime", "residues"])
    return run


def characteristic_polynomial(spark: SparkSession, matrix: np.ndarray) -> list[int]:
    """Exact coefficients of det(xI - matrix), lowest power first, for a positive semi-definite matrix of whole numbers."""
    primes = primes_for(coefficient_bits(matrix))
    tasks = min(len(primes), 4 * spark.sparkContext.defaultParallelism)
    table = spark.createDataFrame([(p,) for p in primes], "prime long").repartition(tasks)
    return combine({r.prime: r.residues for r in
                    table.mapInArrow(_residues(matrix), "prime long, residues array<long>").collect()})


def fit_whitener(fit_list: DataFrame, width: int, components: int = COMPONENTS) -> Whitener:
    """Fit on the distinct whole-number vectors ``x`` of ``fit_list``, of at most ``width`` entries each."""
    sums = (fit_list.select("x").mapInArrow(_partial_sums(width), "i int, j int, limb int, value long")
            .groupBy("i", "j", "limb").agg(F.sum(F.col("value").cast("decimal(38,0)")).alias("value")))
    table = np.zeros((width + 1, width + 1), dtype=object)
    for r in sums.collect():  # as many rows as pairs of dimensions, however many vectors there are
        table[r.i, r.j] += int(r.value) << _SUM_BITS * r.limb
        table[r.j, r.i] = table[r.i, r.j]
    count, means = int(table[0, 0]), table[0, 1:]
    scatter = count * table[1:, 1:] - np.outer(means, means)
    trace = int(scatter.trace()) if width else 0
    if not trace:
        return Whitener(count, means.tolist(), np.zeros((0, width)), [], [])
    roots = list(largest_roots(characteristic_polynomial(fit_list.sparkSession, scatter), trace + 1, components))
    return Whitener(count, means.tolist(), eigenvectors(scatter, roots), [float(r) for r in roots],
                    [float(r / Fraction(trace)) for r in roots])


def _project(model: Whitener, names: list[str]):
    """Keep the columns ``names`` and add the exact deviation and the whitened vector of each row."""
    width, largest = len(model.sums), max(map(abs, model.sums), default=0)
    weights = model.components.T / np.sqrt(model.roots)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch.column("x"), width)
            reach = model.count * max(int(x.max(initial=0)), -int(x.min(initial=0))) + largest
            kind = np.int64 if width * reach ** 2 <= _LARGEST else object
            moved = model.count * x.astype(kind) - np.array(model.sums, dtype=kind)
            deviation = [Decimal(d) if d < 10 ** 38 else None for d in (moved * moved).sum(axis=1).tolist()]
            whitened = moved.astype(np.float64) @ weights
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(n) for n in names), pa.array(deviation, pa.decimal128(38, 0)),
                 pa.array(list(whitened), pa.list_(pa.float64()))], names=[*names, "deviation", "whitened"])
    return run


def project(whole: DataFrame, model: Whitener) -> DataFrame:
    """(vec_id, deviation, whitened) of whole-number vectors; ``deviation`` is null beyond 38 digits."""
    return (whole.select(F.col("vec_id").cast("long"), "x")
            .mapInArrow(_project(model, ["vec_id"]), "vec_id long, deviation decimal(38,0), whitened array<double>"))


def identity_error(fit_list: DataFrame, model: Whitener) -> float:
    """How far the covariance of the whitened fit list is from the identity, as its largest entry."""
    places = range(len(model.roots))
    columns = fit_list.select(F.lit(None).alias("vec_id"), "x").transform(project, model).select(
        *[F.col("whitened")[i].alias(f"w{i}") for i in places])
    found = columns.agg(*[F.covar_pop(f"w{i}", f"w{j}").alias(f"c{i}_{j}") for i in places for j in places if i <= j]).first()
    return max(abs(found[f"c{i}_{j}"] - (i == j)) for i in places for j in places if i <= j)


def whiten(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """(vec_id, component, n, deviation, whitened, explained, identity_error) per usable vector and component.

    ``deviation`` is the sum over all dimensions of ``(n * x - sum of x)`` squared.
    """
    whole = whole_numbers(vectors.select("vec_id", "embedding"))
    fit_list = stored(whole.select("x").distinct(), "distinct-vectors")
    width = fit_list.agg(F.max(F.size("x"))).first()[0] or 0
    model = fit_whitener(fit_list, width, components)
    error = identity_error(fit_list, model) if model.roots else 0.0
    explained = F.array(*map(F.lit, model.explained)).cast("array<double>")
    return (project(whole, model).select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
            .select("vec_id", (F.col("place") + 1).alias("component"), F.lit(model.count).cast("long").alias("n"), "deviation",
                    "whitened", F.get(explained, F.col("place")).alias("explained"), F.lit(error).alias("identity_error")))
