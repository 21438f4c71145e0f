"""Whitening of embeddings by a Jacobi-Davidson eigensolver that never forms the covariance.

The solver only multiplies the covariance with a few vectors at a time.  Such a
product is one pass over the table: every task centres its rows and returns one
small matrix.  Correction equations, projected against the directions already
found, are solved by MINRES for all open components at once, so a pass serves
all of them.  Converged components are locked and left out of later work.

Entries are integers (fixed-point numbers), so sums, means and deviations are
exact on any number of machines, however far the vectors lie from zero.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kontor.llm.tables import written

#: Matrices of tasks are added up in so many groups before they reach the driver.
GROUPS = 16
#: Steps of MINRES for one correction, and the largest subspace in multiples of the wanted components.
INNER_STEPS, LARGEST_SPACE = 6, 4
#: A residual below this share of the largest eigenvalue is rounding; so is an eigenvalue.
ROUNDING = 1e-14
MOST_ROUNDS = 500
#: Entries of a matrix that a task works on at once.
BLOCK = 1 << 21
EXACT = pa.decimal128(38, 0)

Product = Callable[[np.ndarray], np.ndarray]


def complete_vectors(embeddings: DataFrame) -> DataFrame:
    """Rows whose vector is there and has no null or non-finite entry."""
    broken = F.exists("embedding", lambda c: c.isNull() | F.isnan(c.cast("double")) | (F.abs(c.cast("double")) == float("inf")))
    return embeddings.where(F.col("embedding").isNotNull() & (F.size("embedding") > 0)).where(~broken)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Parts of the batches with their vectors as a matrix of at most about BLOCK entries."""
    for batch in batches:
        width = len(batch.column("vector")[0]) if batch.num_rows else 1
        step = max(1, BLOCK // width)
        for first in range(0, batch.num_rows, step):
            part = batch.slice(first, step)
            yield part, part.column("vector").flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _squares(offsets: np.ndarray) -> pa.Array:
    """The exact sum of squares of every row, also where it needs more than 64 bits."""
    if float(np.abs(offsets).max()) ** 2 * offsets.shape[1] < 2.0**62:
        return pa.array((offsets**2).sum(axis=1)).cast(EXACT)
    return pa.array([Decimal(s) for s in (offsets.astype(object) ** 2).sum(axis=1)], EXACT)


def _added(rows: DataFrame, part: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum of ``part`` (a matrix of one shape) over blocks of the vectors in ``rows``."""

    def worked(batches: Iterator[pa.RecordBatch]):
        total = None
        for _, matrix in _blocks(batches):
            more = part(matrix)
            total = more if total is None else total + more
        if total is not None:
            yield pa.RecordBatch.from_pydict({"kind": [total.dtype.str], "width": [total.shape[1]], "sums": [total.tobytes()]})

    def merged(batches: Iterator[pa.RecordBatch]):
        parts = (r for batch in batches for r in batch.to_pylist())
        total = None
        for r in parts:
            more = np.frombuffer(r["sums"], r["kind"])
            total, width, kind = more if total is None else total + more, r["width"], r["kind"]
        if total is not None:
            yield pa.RecordBatch.from_pydict({"kind": [kind], "width": [width], "sums": [total.tobytes()]})

    schema = "kind string, width long, sums binary"
    sums = rows.select("vector").mapInArrow(worked, schema)
    if rows.rdd.getNumPartitions() > GROUPS:
        sums = sums.repartition(GROUPS).mapInArrow(merged, schema)
    parts = [np.frombuffer(r.sums, r.kind).reshape(-1, r.width) for r in sums.collect()]
    return np.sum(parts, axis=0)


def _orthonormal(vectors: np.ndarray, *against: np.ndarray) -> np.ndarray:
    """An orthonormal basis of what ``vectors`` add to the orthonormal columns of ``against``."""
    known = np.hstack(against)
    for _ in range(2):
        vectors = vectors - known @ (known.T @ vectors)
        left, size, _ = np.linalg.svd(vectors, full_matrices=False)
        vectors = left[:, size > 1e-10 * max(size.max(initial=0), 1e-300)]
    return vectors


def _corrections(product: Product, known: np.ndarray, shifts: np.ndarray, residuals: np.ndarray) -> np.ndarray:
    """Per column an approximate t with (I - QQ')(A - shift)(I - QQ') t = -residual, Q being ``known``.

    A few steps of MINRES, all columns side by side.
    """
    project = lambda v: v - known @ (known.T @ v)
    size = lambda v: np.sqrt(np.einsum("ij,ij->j", v, v))
    safe = lambda v: np.where(v == 0, 1.0, v)
    v = project(-residuals)
    beta = size(v)
    v, before = v / safe(beta), np.zeros_like(v)
    found, w, w_before = np.zeros_like(v), np.zeros_like(v), np.zeros_like(v)
    cos, cos_before, sin, sin_before = np.ones_like(beta), np.ones_like(beta), np.zeros_like(beta), np.zeros_like(beta)
    left, off = beta.copy(), np.zeros_like(beta)
    for _ in range(INNER_STEPS):
        y = project(product(v) - v * shifts) - before * off
        alpha = np.einsum("ij,ij->j", v, y)
        y -= v * alpha
        following = size(y)
        # The newest column of the tridiagonal matrix, turned by the last two rotations.
        third = sin_before * off
        second = cos * cos_before * off + sin * alpha
        first = cos * alpha - sin * cos_before * off
        radius = np.hypot(first, following)
        cos_before, sin_before, cos, sin = cos, sin, first / safe(radius), following / safe(radius)
        w, w_before = (v - w * second - w_before * third) / safe(radius), w
        found += w * (cos * left)
        left = -sin * left
        before, v, off = v, y / safe(following), following
    return found


def largest_eigenvectors(product: Product, size: int, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues, falling, and their unit eigenvectors as columns.

    ``product`` multiplies a symmetric positive matrix of ``size`` rows with the
    columns it is given.  Fewer pairs come back if the matrix has fewer
    eigenvalues above rounding.
    """
    count = min(count, size)
    locked, values = np.zeros((size, 0)), np.zeros(0)
    space = _orthonormal(np.random.default_rng(11).standard_normal((size, count)), locked)
    image, scale = product(space), 0.0
    for _ in range(MOST_ROUNDS):
        small = space.T @ image
        theta, turn = np.linalg.eigh((small + small.T) / 2)
        theta, turn = theta[::-1], turn[:, ::-1]
        space, image = space @ turn, image @ turn
        scale = max(scale, theta.max(initial=0.0))
        residuals = image - space * theta
        open_now = min(count - len(values), len(theta))
        sizes = np.linalg.norm(residuals[:, :open_now], axis=0)
        good = sizes <= ROUNDING * scale * np.sqrt(size)
        done = open_now if good.all() else int(np.argmin(good))  # the leading ones only, so that none is skipped
        locked, values = np.hstack([locked, space[:, :done]]), np.concatenate([values, theta[:done]])
        space, image, theta, residuals = space[:, done:], image[:, done:], theta[done:], residuals[:, done:]
        wanted = count - len(values)
        if wanted == 0 or locked.shape[1] == size:
            break
        if space.shape[1] > LARGEST_SPACE * count:
            space, image = space[:, : 2 * count], image[:, : 2 * count]
        found = space[:, :wanted]
        new = _corrections(product, np.hstack([locked, found]), theta[:wanted], residuals[:, :wanted])
        new = _orthonormal(new, locked, space)
        if not new.shape[1]:
            new = _orthonormal(np.random.default_rng(space.shape[1]).standard_normal((size, wanted)), locked, space)
        space, image = np.hstack([space, new]), np.hstack([image, product(new)])
    else:
        raise ArithmeticError(f"{count - len(values)} components have not converged")
    order = np.argsort(-values, kind="stable")
    real = order[values[order] > ROUNDING * size * scale]
    return values[real], locked[:, real]


def whiten(vectors: DataFrame, components: int = 32) -> DataFrame:
    """Whitened coordinates of every row of ``vectors`` (vec_id, vector array<long>).

    One row per vector and component, with vec_id; component, from 1 by falling
    variance; n, the vectors; deviation, the exact squared distance from the
    mean times n squared; whitened, the coordinate over its standard deviation;
    explained, the component's share of all variance; identity_error, the
    largest entry by which the covariance of the whitened rows misses the
    identity.  Repeated rows count each.  There are fewer components where the
    vectors span fewer dimensions: none for an empty table, for a single vector
    and for equal ones.  Vectors must have one length; another is an error.
    """
    schema = "vec_id long, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"
    rows = written(vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("vector").cast("array<long>").alias("vector")), "vectors")
    n, shortest, size = rows.agg(F.count("*"), F.min(F.size("vector")), F.max(F.size("vector"))).first()
    if n and shortest != size:
        raise ValueError(f"vectors have between {shortest} and {size} entries")
    if not n:
        return rows.sparkSession.createDataFrame([], schema)
    sums = _added(rows, lambda x: x.sum(axis=0, keepdims=True))[0]

    def centred(x: np.ndarray) -> np.ndarray:
        return (x * n - sums) / n

    def product(columns: np.ndarray) -> np.ndarray:
        return _added(rows, lambda x: (c := centred(x)).T @ (c @ columns)) / n

    variance = float(_added(rows, lambda x: (centred(x) ** 2).sum(axis=0, keepdims=True)).sum()) / n
    values, axes = largest_eigenvectors(product, size, components) if variance else (np.zeros(0), np.zeros((size, 0)))
    if not len(values):
        return rows.sparkSession.createDataFrame([], schema)
    scaled = axes / np.sqrt(values)
    error = float(np.abs(scaled.T @ product(scaled) - np.eye(len(values))).max())

    def worked(batches: Iterator[pa.RecordBatch]):
        k = len(values)
        for part, x in _blocks(batches):
            each = pa.array(np.repeat(np.arange(len(x)), k))
            yield pa.RecordBatch.from_pydict({
                "vec_id": part.column("vec_id").take(each), "component": pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(x))),
                "n": pa.array(np.full(len(x) * k, n)), "deviation": _squares(x * n - sums).take(each), "whitened": pa.array((centred(x) @ scaled).ravel()),
                "explained": pa.array(np.tile(values / variance, len(x))), "identity_error": pa.array(np.full(len(x) * k, error)),
            })

    return rows.mapInArrow(worked, schema)
