"""Whiten embeddings: project them on the leading axes of their covariance and scale these to variance 1.

Leading eigenvalues are found by slicing the spectrum. The signs of D in an
LDL' factorisation of ``covariance - shift`` tell how many eigenvalues lie above
a shift, so halving intervals isolates each one; Rayleigh quotient iteration then
converges within a few steps, and two more counts confirm its number.

Spark sums the vectors, then the products of centred vectors; only these sums,
whose size depends on the dimension alone, reach the driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellpulse.llm.texts import arrow_of, table

#: Leading components that are returned.
COMPONENTS = 32
#: Entries become whole numbers: this many steps a unit, and an offset.
STEPS, OFFSET = 64, 1_000_000
#: Entries beyond this count as this, so that the whole numbers fit longs.
LARGEST = 2.0 ** 46
#: Bits of a whole number that are summed apart from the higher ones.
LOW_BITS = 26
EPS = np.finfo(float).eps


def eigenvalues_above(matrix: np.ndarray, shift: float) -> int:
    """Number of the symmetric ``matrix``'s eigenvalues above ``shift``.

    LDL' factorisation with complete pivoting; D has blocks of one or two rows,
    and a block of two always has one eigenvalue of either sign.
    """
    a = matrix - shift * np.eye(len(matrix))
    above = 0
    while len(a):
        diagonal = np.abs(np.diag(a))
        p = int(diagonal.argmax())
        off = np.abs(a - np.diag(np.diag(a)))
        i, j = divmod(int(off.argmax()), len(a))
        if not max(diagonal[p], off[i, j]):
            break
        block = [p] if diagonal[p] >= 0.64 * off[i, j] else [i, j]
        rest = np.delete(np.arange(len(a)), block)
        pivot, across = a[np.ix_(block, block)], a[np.ix_(rest, block)]
        above += 1 if len(block) == 2 else int(pivot[0, 0] > 0)
        a = a[np.ix_(rest, rest)] - across @ np.linalg.solve(pivot, across.T)
    return above


def slices(matrix: np.ndarray, wanted: int, width: float) -> Iterator[tuple[int, int, float, float]]:
    """Intervals that hold the ``wanted`` largest eigenvalues, from the top.

    Each is ``(first, last, low, high)``: eigenvalues ``first`` to ``last``,
    counted from 1. One alone has no other within the interval's own length on
    either side; several stay together only within an interval of ``width``.
    """
    reach = np.abs(matrix).sum(axis=1).max() + width
    open_parts = [(0, len(matrix), -reach, reach)]
    while open_parts:
        before, upto, low, high = open_parts.pop()
        if before >= min(upto, wanted):
            continue
        if high - low <= width or upto - before == 1 and (
                eigenvalues_above(matrix, 2 * high - low) == before and eigenvalues_above(matrix, 2 * low - high) == upto):
            yield before + 1, upto, low, high
            continue
        middle = (low + high) / 2
        above = eigenvalues_above(matrix, middle)
        open_parts += [(above, upto, low, middle), (before, above, middle, high)]


def refine(matrix: np.ndarray, low: float, high: float, found: np.ndarray, start: np.ndarray) -> tuple[float, np.ndarray]:
    """An eigenpair of ``matrix`` with its value between ``low`` and ``high``, orthogonal to the rows of ``found``."""
    def apart(v: np.ndarray) -> np.ndarray:
        for _ in range(2):
            v = v - found.T @ (found @ v)
        return v / np.linalg.norm(v)

    size = np.abs(matrix).max()
    shift, v = (low + high) / 2, apart(start)
    for _ in range(100):
        # A shift that hits the eigenvalue makes the system singular; a last bit moves it away.
        shifted = matrix - (shift + EPS * size) * np.eye(len(matrix))
        try:
            v = apart(np.linalg.solve(shifted, v))
        except np.linalg.LinAlgError:
            shifted[np.diag_indices_from(shifted)] += 8 * EPS * size
            v = apart(np.linalg.solve(shifted, v))
        quotient = float(v @ matrix @ v)
        error = float(np.linalg.norm(matrix @ v - quotient * v))
        if error <= 8 * EPS * size * len(matrix) ** 0.5:
            break
        # An eigenvalue lies within the error of the quotient. Once that can only be the wanted one, the quotient
        # becomes the shift; until then the middle stays, as no other eigenvalue is nearer to it.
        if 2 * low - high < quotient - error and quotient + error < 2 * high - low:
            shift = quotient
    return quotient, v


def leading_eigenpairs(matrix: np.ndarray, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` largest eigenvalues of a symmetric matrix, falling, and their unit vectors as rows.

    Raises ``ArithmeticError`` if counts of eigenvalues contradict the numbering.
    """
    n = len(matrix)
    wanted = min(wanted, n)
    size = np.abs(matrix).max() if n else 0.0
    if not size:
        return np.zeros(wanted), np.eye(n)[:wanted]
    slack = 64 * EPS * size * n
    values, vectors = np.zeros(0), np.zeros((0, n))
    random = np.random.default_rng(0)
    for first, last, low, high in slices(matrix, wanted, slack):
        for _ in range(first, last + 1):
            value, v = refine(matrix, low, high, vectors, random.standard_normal(n))
            values, vectors = np.append(values, value), np.vstack([vectors, v])
        if eigenvalues_above(matrix, min(values[first - 1:]) - 2 * slack) < last or \
                eigenvalues_above(matrix, max(values[first - 1:]) + 2 * slack) >= first:
            raise ArithmeticError(f"eigenvalues {first} to {last} were not found")
    order = np.argsort(-values, kind="stable")[:wanted]
    return values[order], vectors[order]


def whole_numbers(vectors: DataFrame, id_column: str, column: str) -> DataFrame:
    """``id`` and ``x``, each entry as a whole number; rows with missing or non-finite entries go."""
    entries = F.col(column).cast("array<double>")
    # NaN exceeds every number, infinity included.
    finite = F.forall(entries, lambda c: F.coalesce(F.abs(c) < float("inf"), F.lit(False)))
    held = F.transform(entries, lambda c: F.least(F.greatest(c, F.lit(-LARGEST)), F.lit(LARGEST)))
    return (vectors.where(finite).select(F.col(id_column).cast("long").alias("id"), F.transform(
        held, lambda c: F.floor(c * STEPS).cast("long") + OFFSET).alias("x")))


def matrix_of(batch: pa.RecordBatch, dimension: int) -> np.ndarray:
    return batch.column("x").flatten().to_numpy(zero_copy_only=False).reshape(-1, dimension)


def summed(frame: DataFrame, function, shape: tuple[int, int], kind: type) -> np.ndarray:
    """The sum of ``function(x)`` over batches of ``frame``, an array of ``shape``.

    Tasks send one row for each row of the array, and Spark adds these up.
    """
    schema = "line int, part binary"
    arrow, (lines, dimension) = arrow_of(frame.sparkSession, schema), shape

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((lines, dimension), kind)
        for batch in batches:
            total += function(matrix_of(batch, dimension))
        yield pa.RecordBatch.from_arrays([pa.array(range(lines), pa.int32()),
                                          pa.array([row.tobytes() for row in total], pa.binary())], schema=arrow)

    def merge(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in parts:
            for line, part in zip(*(c.to_pylist() for c in batch.columns)):
                totals[line] = totals.get(line, 0) + np.frombuffer(part, kind)
        if totals:
            yield pa.RecordBatch.from_arrays([pa.array(totals, pa.int32()),
                                              pa.array([t.tobytes() for t in totals.values()], pa.binary())], schema=arrow)

    merged = frame.select("x").mapInArrow(partial, schema).repartition("line").mapInArrow(merge, schema)
    rows = {r["line"]: np.frombuffer(r["part"], kind) for r in merged.collect()}
    return np.array([rows[line] for line in range(lines)])


def deviations(apart: np.ndarray, over: np.ndarray, n: int) -> list[int]:
    """The exact sum of (n * apart - over) squared for each row."""
    largest = float(np.abs(apart).max(initial=0))
    if largest * max(largest, n) * apart.shape[1] >= 2.0 ** 62:
        apart = apart.astype(object)
    squares, products = (apart * apart).sum(axis=1).tolist(), (apart * over).sum(axis=1).tolist()
    shifts = sum(int(o) ** 2 for o in over)
    return [n * n * s - 2 * n * p + shifts for s, p in zip(squares, products)]


def whiten(vectors: DataFrame, id_column: str = "vec_id", column: str = "embedding",
           components: int = COMPONENTS) -> DataFrame:
    """Whitened coordinates of every usable row.

    Rows whose vector is null or holds a null or non-finite entry are left out.
    Entries are first rounded down to steps of 1/64. One row per vector and
    component (from 1, by falling variance): ``n`` vectors in all, ``deviation``
    (the vector's squared distance from the mean times n squared, exact; null
    beyond the range of a long), ``whitened``, ``explained`` (the component's
    share of all variance) and ``identity_error`` (how far the covariance of
    all whitened coordinates is from the identity, at most).

    Components without variance cannot be scaled and are left out, so equal
    vectors, a single vector or an empty table give no rows. Vectors must have
    equal lengths. Repeated rows count and are returned as often.
    """
    rows = whole_numbers(vectors, id_column, column)
    size = rows.agg(F.count(F.lit(1)).alias("n"), F.min(F.size("x")).alias("least"), F.max(F.size("x")).alias("most")).first()
    if size["least"] != size["most"]:
        raise ValueError(f"vectors have {size['least']} to {size['most']} entries")
    schema = ("id long, component int, n long, deviation long, whitened double, explained double, "
              "identity_error double")
    n, dimension = size["n"], size["most"]
    if not n or not dimension:
        return vectors.sparkSession.createDataFrame([], schema).withColumnRenamed("id", id_column)
    high, low = summed(rows, lambda x: np.stack([(x >> LOW_BITS).sum(axis=0), (x & (1 << LOW_BITS) - 1).sum(axis=0)]),
                       (2, dimension), np.int64).astype(object)
    sums = (high << LOW_BITS) + low
    base, over = (sums // n).astype(np.int64), (sums % n).astype(np.int64)

    def centred(x: np.ndarray) -> np.ndarray:
        return (x - base).astype(float) - over / n

    covariance = summed(rows, lambda x: (c := centred(x)).T @ c, (dimension, dimension), np.float64) / n
    covariance = (covariance + covariance.T) / 2
    values, axes = leading_eigenpairs(covariance, components)
    kept = values > 64 * EPS * dimension * values[0]
    values, axes = values[kept], axes[kept]
    scaled = axes / np.sqrt(values)[:, None]
    error = float(np.abs(scaled @ covariance @ scaled.T - np.eye(len(values))).max(initial=0))
    explained = values / np.trace(covariance) if len(values) else values
    arrow = arrow_of(vectors.sparkSession, schema)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k = len(values)
        for batch in batches if k else ():
            x = matrix_of(batch, dimension)
            deviation = [d if d < 1 << 63 else None for d in deviations(x - base, over, n)]
            ones = len(x)
            yield pa.RecordBatch.from_arrays([
                batch.column("id").cast(pa.int64()).take(pa.array(np.repeat(np.arange(ones), k))),
                pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), ones)), pa.array(np.full(ones * k, n)),
                pa.array(deviation, pa.int64()).take(pa.array(np.repeat(np.arange(ones), k))),
                pa.array((centred(x) @ scaled.T).ravel()), pa.array(np.tile(explained, ones)),
                pa.array(np.full(ones * k, error))], schema=arrow)

    return rows.mapInArrow(project, schema).withColumnRenamed("id", id_column)


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """All usable ``embeddings`` on their 32 leading axes."""
    return whiten(table(spark, folder, "embeddings"))
