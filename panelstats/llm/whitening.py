"""Whitening of embeddings from the singular values of their centred rows.

Every task reduces its centred rows to a small triangular matrix by QR, block after block,
and these are joined in a tree, so the covariance is never formed and nothing is squared
before it is decomposed. The last triangle is brought to bidiagonal form by Householder
reflections. Differential quotient-difference sweeps with shifts (dqds) find its singular
values to high relative accuracy, and twisted factorisations give the direction of each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelstats.session import materialize
from panelstats.sources.tables import read_table

COMPONENTS = 8
# Entries are rounded down to steps of this share and shifted, so that sums of them are exact.
STEPS, SHIFT = 1024, 100_000
# Rows that one QR takes, and triangles that one task joins.
BLOCK_ROWS = 4096
JOINED = 64
EPS = np.finfo(float).eps


def triangle(rows: np.ndarray) -> np.ndarray:
    """The square upper triangle with the same singular values and right directions as ``rows``."""
    dims = rows.shape[1]
    r = np.linalg.qr(rows, mode="r")
    return np.vstack((r, np.zeros((dims - len(r), dims)))) if len(r) < dims else r


def bidiagonalise(r: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal, upper diagonal and right factor ``v`` with ``r = u @ bidiagonal @ v.T``."""
    r, n = r.copy(), len(r)
    v = np.eye(n)

    def reflection(x: np.ndarray) -> np.ndarray:
        """Unit vector whose reflection turns ``x`` into a multiple of the first axis."""
        w = x.copy()
        w[0] += np.copysign(np.linalg.norm(x), x[0])
        return w / (np.linalg.norm(w) or 1.0)

    for k in range(n):
        w = reflection(r[k:, k])
        r[k:, k:] -= 2 * np.outer(w, w @ r[k:, k:])
        if k < n - 2:
            w = reflection(r[k, k + 1:])
            r[k:, k + 1:] -= 2 * np.outer(r[k:, k + 1:] @ w, w)
            v[:, k + 1:] -= 2 * np.outer(v[:, k + 1:] @ w, w)
    return np.diag(r).copy(), np.diag(r, 1).copy(), v


def _sweep(q: np.ndarray, e: np.ndarray, shift: float) -> tuple[np.ndarray, np.ndarray, float] | None:
    """One dqds transform by ``shift``; None if the shift was too large."""
    new_q, new_e = np.empty_like(q), np.empty_like(e)
    d = q[0] - shift
    for i in range(len(e)):
        new_q[i] = d + e[i]
        if d < 0 or not new_q[i] > 0:
            return None
        ratio = q[i + 1] / new_q[i]
        new_e[i] = e[i] * ratio
        d = d * ratio - shift
    if d < 0:
        return None
    new_q[-1] = d
    return new_q, new_e, d


def squared_singular_values(diagonal: np.ndarray, upper: np.ndarray) -> np.ndarray:
    """Squares of a bidiagonal matrix's singular values, largest first, by dqds."""
    scale = float(max(np.abs(diagonal).max(initial=0), np.abs(upper).max(initial=0)))
    if scale == 0:
        return np.zeros(len(diagonal))
    # Entries that are lost beside the largest one become the smallest that still counts.
    q = np.maximum((diagonal / scale) ** 2, EPS ** 4)
    found, work, total = [], [(q, (upper / scale) ** 2, 0.0)], 0.0
    while work:
        q, e, total = work.pop()
        while len(q):
            cut = np.flatnonzero(e <= EPS ** 2 * (total + np.minimum(q[:-1], q[1:])))
            if len(cut):
                at = int(cut[-1]) + 1
                if at < len(q) - 1:
                    work.append((q[:at], e[:at - 1], total))
                    q, e = q[at:], e[at:]
                    continue
                found.append(total + q[-1])
                q, e = q[:-1], e[:-1]
                continue
            if len(q) == 1:
                found.append(total + q[0])
                break
            # The smaller eigenvalue of the last two rows bounds the least one closely from above.
            a, b, c = q[-2] + (e[-2] if len(e) > 1 else 0.0), q[-1] + e[-1], q[-2] * e[-1]
            low = 2 * (a * b - c) / (a + b + ((a - b) ** 2 + 4 * c) ** 0.5)
            shift = max(0.0, min(low, q[-1]) * (1 - 1e-3))
            made = _sweep(q, e, shift)
            while made is None:
                shift = shift / 4 if shift > EPS * q.min() else 0.0
                made = _sweep(q, e, shift)
            q, e, _ = made
            total += shift
    return np.sort(np.array(found))[::-1] * scale ** 2


def _twisted(main: np.ndarray, off: np.ndarray, value: float, start: np.ndarray | None) -> np.ndarray:
    """Direction of a tridiagonal matrix's eigenvalue, by the twisted factorisation whose
    middle pivot is the smallest; without ``start`` the right side is the twist's own axis."""
    n, tiny = len(main), EPS * (np.abs(main).max() + np.abs(off).max(initial=0))
    main = main - value

    def pivot(x: float) -> float:
        return x if abs(x) > tiny else (tiny if x >= 0 else -tiny)

    down, up = main.copy(), main.copy()
    for i in range(1, n):
        down[i] -= off[i - 1] ** 2 / pivot(down[i - 1])
    for i in range(n - 2, -1, -1):
        up[i] -= off[i] ** 2 / pivot(up[i + 1])
    middle = down + up - main
    k = int(np.abs(middle).argmin())
    b = np.zeros(n) if start is None else start.copy()
    if start is None:
        b[k] = 1.0
    for i in range(k):
        b[i + 1] -= off[i] / pivot(down[i]) * b[i]
    for i in range(n - 1, k, -1):
        b[i - 1] -= off[i - 1] / pivot(up[i]) * b[i]
    z = np.zeros(n)
    z[k] = b[k] / pivot(middle[k])
    for i in range(k - 1, -1, -1):
        z[i] = (b[i] - off[i] * z[i + 1]) / pivot(down[i])
    for i in range(k + 1, n):
        z[i] = (b[i] - off[i - 1] * z[i - 1]) / pivot(up[i])
    return z / np.linalg.norm(z)


def principal_directions(r: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest squared singular values of ``r`` and their right directions as columns.

    Directions whose values lie close together are kept at right angles. Values that
    rounding alone could have made are left out.
    """
    diagonal, upper, v = bidiagonalise(r)
    values = squared_singular_values(diagonal, upper)
    values = values[:most][values[:most] > values[0] * (EPS * len(r)) ** 2 * 100] if len(values) and values[0] > 0 else values[:0]
    main = diagonal ** 2 + np.append(0, upper ** 2)
    off = diagonal[:-1] * upper
    found: list[np.ndarray] = []
    rng = np.random.default_rng(12)
    for i, value in enumerate(values):
        close = [z for z, other in zip(found, values, strict=False) if other - value < 1e-3 * values[0]]
        z = _twisted(main, off, value, None)
        for attempt in range(8):
            size = 1.0
            for _ in range(2):
                for other in close:
                    z = z - (z @ other) * other
                size *= np.linalg.norm(z)
                z = z / (np.linalg.norm(z) or 1.0)
            if size > 0.5:
                break
            # Nothing new was left: start from another right side.
            z = rng.normal(size=len(z)) if attempt % 2 == 0 and size < 1e-6 else z
            z = _twisted(main, off, value, z)
        found.append(z)
    return values, v @ np.array(found).T.reshape(len(r), len(found))


def join_triangles(rows: DataFrame, dims: int, centre: np.ndarray) -> np.ndarray:
    """The triangle of all rows of ``x``, less the centre. Only the last few reach the driver."""

    def reduce(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        r = np.zeros((0, dims))
        for frame in frames:
            for at in range(0, len(frame), BLOCK_ROWS):
                r = triangle(np.vstack((r, np.stack(frame["x"][at:at + BLOCK_ROWS]) - centre)))
        if len(r):
            yield pd.DataFrame({"task": [TaskContext.get().partitionId()], "r": [r.tobytes()]})

    def join(frame: pd.DataFrame) -> pd.DataFrame:
        stacked = np.vstack([np.frombuffer(r).reshape(dims, dims) for r in frame.sort_values("task")["r"]])
        return pd.DataFrame({"task": frame["task"][:1] // JOINED, "r": [triangle(stacked).tobytes()]})

    schema = "task int, r binary"
    parts = materialize(rows.select("x").mapInPandas(reduce, schema), "triangles")
    while parts.count() > JOINED:
        parts = materialize(parts.groupBy((F.col("task") / JOINED).cast("int")).applyInPandas(join, schema), "triangles")
    last = sorted((r["task"], bytes(r["r"])) for r in parts.collect())
    return triangle(np.vstack([np.frombuffer(r).reshape(dims, dims) for _, r in last]))


def whiten(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
           components: int = COMPONENTS) -> DataFrame:
    """One row per vector and component: the id, ``component`` from 1, ``n``, ``deviation``,
    ``whitened``, ``explained`` and ``identity_error``.

    Entries count as whole numbers of 1/1024 (see ``STEPS``), so sums over the table are
    exact and the result doesn't depend on how it is split. ``whitened`` is the centred
    vector along the component over the spread there; ``explained`` is the component's share
    of the variance; ``deviation`` is the squared distance from the mean in units of 1/n, and
    too large a number stops the job. ``identity_error`` says how far the covariance of all
    whitened rows is from the identity.

    Null vectors and those with null or non-finite entries take no part, nor do rows with
    another number of dimensions than most have. Repeated rows and null ids count like any
    other. Directions without variance have no component, so a constant or empty table gives
    no rows.
    """
    spark = vectors.sparkSession
    kind = vectors.schema[id_col].dataType.simpleString()
    v = vectors[vector_col].cast("array<double>")
    finite = F.forall(v, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    whole = F.transform(v, lambda c: F.floor(c * STEPS).cast("long") + SHIFT)
    rows = vectors.select(vectors[id_col].alias("id"), whole.alias("x")).where(F.coalesce(finite, F.lit(False)))
    result = (f"id {kind}, component int, n long, deviation long, whitened double, explained double")
    size = rows.where("size(x) > 0").groupBy(F.size("x").alias("dims")).count().orderBy(F.desc("count"), "dims").first()
    if size is None:
        return spark.createDataFrame([], result + ", identity_error double").withColumnRenamed("id", id_col)
    dims, n = size
    rows = materialize(rows.where(F.size("x") == dims), "whole-vectors")
    total = rows.agg(*[F.sum(F.get("x", i)) for i in range(dims)]).first()
    centre = np.array([t / n for t in total])
    r = join_triangles(rows, dims, centre)
    values, directions = principal_directions(r, components)
    scaled = directions / np.sqrt(values / n) if len(values) else directions
    explained = values / (r ** 2).sum() if len(values) else values

    def project(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for at in range(0, len(frame), BLOCK_ROWS):
                part = frame[at:at + BLOCK_ROWS]
                w = (np.stack(part["x"]) - centre) @ scaled
                yield pd.DataFrame({"id": part["id"].repeat(len(values)), "deviation": part["deviation"].repeat(len(values)),
                                    "component": np.tile(np.arange(1, len(values) + 1), len(part)), "n": n,
                                    "whitened": w.ravel(), "explained": np.tile(explained, len(part))})[
                                        ["id", "component", "n", "deviation", "whitened", "explained"]]

    def moments(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        k = len(values)
        sums = np.zeros((k + 1, k))
        for frame in frames:
            for at in range(0, len(frame), BLOCK_ROWS):
                w = (np.stack(frame["x"][at:at + BLOCK_ROWS]) - centre) @ scaled
                sums += np.vstack((w.T @ w, w.sum(0)))
        yield pd.DataFrame({"i": np.arange((k + 1) * k), "s": sums.ravel()})

    if not len(values):
        return spark.createDataFrame([], result + ", identity_error double").withColumnRenamed("id", id_col)
    k = len(values)
    sums = np.zeros((k + 1) * k)
    for row in rows.select("x").mapInPandas(moments, "i int, s double").groupBy("i").agg(F.sum("s").alias("s")).collect():
        sums[row["i"]] = row["s"] / n
    sums = sums.reshape(k + 1, k)
    error = float(np.abs(sums[:k] - np.outer(sums[k], sums[k]) - np.eye(k)).max())
    gaps = F.transform("x", lambda c, i: c * n - F.get(F.lit(list(total)), i))
    deviation = F.aggregate(gaps, F.lit(0).cast("long"), lambda a, g: a + g * g)
    return (rows.withColumn("deviation", deviation).mapInPandas(project, result)
            .withColumn("identity_error", F.lit(error)).withColumnRenamed("id", id_col))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The embeddings along their eight widest directions, with unit variance along each."""
    return whiten(read_table(spark, folder, "embeddings"))
