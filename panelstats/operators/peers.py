"""Entities compared with those most like them.

The nearest others of every entity are found exactly and without comparing all with all.
Points are dealt to boxes of similar size by splitting at medians. Each box first searches
itself, which bounds how far a point's nearest others can be. The point then visits only
the boxes that reach into that distance.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelstats.session import materialize

# Points that a box should hold, and sampled points per box from which the splits are taken.
BOX_POINTS = 4096
SAMPLED = 64
# Distances computed at once.
BLOCK = 1 << 21


def standardise(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Adds ``point``: the columns less their mean, over their population deviation; constants become 0."""
    stats = df.agg(*[f(c).alias(f"{n}{i}") for i, c in enumerate(columns)
                     for n, f in (("m", F.avg), ("s", F.stddev_pop), ("lo", F.min), ("hi", F.max))]).first()
    scaled = [(F.col(c) - stats[f"m{i}"]) / stats[f"s{i}"] if stats[f"s{i}"] and stats[f"lo{i}"] < stats[f"hi{i}"] else F.lit(0.0)
              for i, c in enumerate(columns)]
    return df.withColumn("point", F.array(*scaled))


def split_boxes(points: np.ndarray, boxes: int) -> list[tuple[int, float]]:
    """A tree of splits (dimension, limit) in heap order, with at least ``boxes`` leaves."""
    level, tree = [points], []
    while len(level) < boxes:
        below = []
        for part in level:
            wide = int(np.argmax(np.ptp(part, axis=0))) if len(part) else 0
            limit = float(np.median(part[:, wide])) if len(part) else 0.0
            tree.append((wide, limit))
            low = part[:, wide] <= limit
            below += [part[low], part[~low]]
        level = below
    return tree


def _box_of(points: np.ndarray, tree: list[tuple[int, float]]) -> np.ndarray:
    dims, limits = (np.array(c) for c in zip(*tree)) if tree else (np.zeros(0, int), np.zeros(0))
    at = np.zeros(len(points), int)
    for _ in range((len(tree) + 1).bit_length() - 1):
        at = 2 * at + 1 + (points[np.arange(len(points)), dims[at]] > limits[at])
    return at - len(tree)


def _nearest(queries: np.ndarray, points: np.ndarray, names: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query, candidate and squared distance of each query's ``k`` nearest; ties to the smaller name."""
    order = np.argsort(names, kind="stable")
    points, found = points[order], []
    step = max(1, BLOCK // max(1, len(points)))
    for start in range(0, len(queries), step):
        part = queries[start:start + step]
        far = np.zeros((len(part), len(points)))
        for d in range(points.shape[1]):
            far += (part[:, d, None] - points[None, :, d]) ** 2
        limit = np.partition(far, min(k, len(points)) - 1, axis=1)[:, min(k, len(points)) - 1]
        q, c = np.nonzero(far <= limit[:, None])
        near = far[q, c]
        sort = np.lexsort((c, near, q))
        q, c, near = q[sort], c[sort], near[sort]
        keep = np.arange(len(q)) - np.searchsorted(q, q) < k
        found.append((q[keep] + start, order[c[keep]], near[keep]))
    return tuple(np.concatenate(c) for c in zip(*found, strict=True))


def _stack(column: pd.Series) -> np.ndarray:
    return np.array(column.tolist(), float)


def nearest_entities(entities: DataFrame, k: int, box_points: int = BOX_POINTS) -> DataFrame:
    """``entity, peers``: the ``k`` other entities at the smallest Euclidean distance, nearest first.

    ``entities`` has unique names ``entity`` and a ``point``. At equal distance the smaller
    name comes first. With fewer others, all of them are peers.
    """
    spark = entities.sparkSession
    rows = materialize(entities.select("entity", "point"), "entity_points")
    # Of entities at the same point, only the first k + 1 can be among anyone's k nearest.
    same = Window.partitionBy("point").orderBy("entity")
    named = materialize(rows.withColumn("_n", F.row_number().over(same)).where(F.col("_n") <= k + 1).drop("_n"), "candidates")
    total = named.count()
    if not total:
        return rows.select("entity", F.array().cast("array<string>").alias("peers"))
    boxes = -(-total // box_points)
    sample = named.select("point").sample(min(1.0, SAMPLED * boxes / total), seed=1).toPandas() if boxes > 1 else None
    tree = split_boxes(_stack(sample["point"]), boxes) if boxes > 1 and len(sample) else []

    def deal(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            if len(frame):
                yield frame.assign(box=_box_of(_stack(frame["point"]), tree))

    dealt = materialize(named.mapInPandas(deal, "entity string, point array<double>, box int"), "boxed_points")
    size = len(named.first()["point"])
    edges = dealt.groupBy("box").agg(*[f(F.col("point")[d]) for f in (F.min, F.max) for d in range(size)]).toPandas().to_numpy(float)
    ids, low, high = edges[:, 0].astype(int), edges[:, 1:1 + size], edges[:, 1 + size:]
    wanted = "point array<double>, entity string, distance double"

    def search(queries: pd.DataFrame, points: pd.DataFrame) -> pd.DataFrame:
        if not len(queries) or not len(points):
            return pd.DataFrame({"point": [], "entity": [], "distance": []}, dtype=object)
        q, c, far = _nearest(_stack(queries["point"]), _stack(points["point"]), points["entity"].to_numpy(str), k + 1)
        return pd.DataFrame({"point": queries["point"].to_numpy()[q], "entity": points["entity"].to_numpy()[c], "distance": far})

    def at_home(frame: pd.DataFrame) -> pd.DataFrame:
        return search(frame.loc[~frame["point"].map(tuple).duplicated()], frame)

    def visits(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            step = max(1, BLOCK // (size * len(ids)))
            for part in (frame[at:at + step] for at in range(0, len(frame), step)):
                points = _stack(part["point"])
                gap = np.maximum(np.maximum(low[None] - points[:, None], points[:, None] - high[None]), 0)
                reach = np.where(part["n"] > k, part["farthest"], np.inf)
                # A little slack, as the sums are rounded.
                q, b = np.nonzero((gap ** 2).sum(axis=2) <= reach[:, None] * (1 + 1e-9))
                away = ids[b] != _box_of(points, tree)[q]
                yield pd.DataFrame({"point": part["point"].to_numpy()[q[away]], "box": ids[b[away]]})

    home = materialize(dealt.groupBy("box").applyInPandas(at_home, wanted), "near_at_home")
    reach = home.groupBy("point").agg(F.max("distance").alias("farthest"), F.count("*").alias("n"))
    guests = reach.mapInPandas(visits, "point array<double>, box int")
    abroad = guests.groupBy("box").cogroup(dealt.groupBy("box")).applyInPandas(search, wanted)
    best = home.union(abroad).groupBy("point").agg(
        F.slice(F.array_sort(F.collect_list(F.struct("distance", "entity"))), 1, k + 1)["entity"].alias("near"))
    others = F.slice(F.array_remove("near", F.col("entity")), 1, k)
    return rows.join(best, "point").select("entity", others.alias("peers"))


def peer_benchmark(panel: DataFrame, burden: str, features: Sequence[str], k: int = 10) -> DataFrame:
    """Each entity's average ``burden`` beside that of the ``k`` entities most like it in the features.

    All columns are averaged per entity over the years that have them; entities without one
    of the averages, or without a name, are left out. ``excess`` is what an entity has above
    its peers. Without others, ``peers`` is empty and the comparison null.
    """
    means = panel.where("entity is not null").groupBy("entity").agg(*[F.avg(c).alias(c) for c in [burden, *features]]).dropna()
    means = materialize(means, "entity_means")
    peers = materialize(nearest_entities(standardise(means, features), k), "peers")
    links = peers.select("entity", F.explode("peers").alias("peer"))
    theirs = (links.join(means.select(F.col("entity").alias("peer"), F.col(burden).alias("_theirs")), "peer")
              .groupBy("entity").agg(F.avg("_theirs").alias(f"peer_{burden}")))
    return (means.select("entity", burden).join(peers, "entity").join(theirs, "entity", "left")
            .select("entity", burden, f"peer_{burden}", (F.col(burden) - F.col(f"peer_{burden}")).alias("excess"), "peers"))
