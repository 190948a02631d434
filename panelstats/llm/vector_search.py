"""Approximate nearest neighbours with an adaptive scan over dimensions.

Vectors are dealt to inverted lists by their nearest centroid; a query looks into the
lists nearest to it. How many that takes depends on the table's size and shape, so it is
measured: some queries are first compared with every vector. All vectors are turned by one random rotation, so that the first
dimensions of a difference say how long all of it is. Within a list the scan goes through
blocks of dimensions and drops a candidate as soon as a hypothesis test says that it
can't be among the nearest; what survives is compared exactly on the original vectors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelstats.session import materialize
from panelstats.sources.tables import read_table

# Centroids are fitted on at most so many vectors.
SAMPLE_ROWS = 20_000
MOST_LISTS = 2048
# Lists that a query looks into at least.
PROBES = 24
# Share of the true neighbours that the probed lists must hold, measured on so many queries.
RECALL = 0.95
TRIAL_QUERIES = 256
BLOCK = 16
# Strictness of the test: larger values drop fewer candidates.
EPSILON = 2.1
# Lists are searched in so many buckets, or more if they would pass GROUP_MEMBERS.
BUCKETS = 64
# Members and queries of one group; larger buckets are split.
GROUP_MEMBERS = 16_384
GROUP_QUERIES = 4_096
STEP = 1024


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: no null or non-finite component, and not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _unit(rows: np.ndarray) -> np.ndarray:
    rows = rows / np.abs(rows).max(-1, keepdims=True)
    return rows / np.sqrt((rows * rows).sum(-1, keepdims=True))


def fit_centroids(sample: np.ndarray, lists: int, rounds: int = 10) -> np.ndarray:
    """Spherical k-means over distinct sample vectors."""
    sample = np.unique(sample, axis=0)
    rng = np.random.default_rng(5)
    centres = sample[rng.choice(len(sample), min(lists, len(sample)), replace=False)]
    for _ in range(rounds):
        nearest = (sample @ centres.T).argmax(1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, sample)
        norm = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(norm > 1e-9, sums / np.maximum(norm, 1e-9), centres)
    return centres


def probed_lists(queries: np.ndarray, centres: np.ndarray, probes: int) -> np.ndarray:
    """For every query and list, whether the list is among the ``probes`` nearest."""
    cosines = queries @ centres.T
    last = len(centres) - min(probes, len(centres))
    return cosines >= np.partition(cosines, last, axis=1)[:, last:last + 1]


def measure_probes(members: DataFrame, queries: DataFrame, centres: np.ndarray, k: int) -> int:
    """The number of nearest lists that hold ``RECALL`` of the true neighbours of some queries.

    ``members`` has ``list``, ``id`` and ``v``; up to ``TRIAL_QUERIES`` of ``queries`` are
    compared with all of them.
    """
    trial = queries.select("id", "v").orderBy(F.xxhash64("id"), "id").limit(TRIAL_QUERIES).toPandas()
    if not len(trial):
        return 1
    asked, wanted = trial["id"].to_numpy(), _unit(np.stack(trial["v"]))

    def compare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for f in frames:
            if len(f):
                cosines = wanted @ _unit(np.stack(f["v"])).T
                cosines[asked[:, None] == f["id"].to_numpy()] = -np.inf
                at = np.argsort(-cosines, axis=1)[:, :k]
                yield pd.DataFrame({"query": np.arange(len(asked)).repeat(at.shape[1]), "list": f["list"].to_numpy()[at.ravel()],
                                    "score": np.take_along_axis(cosines, at, 1).ravel()})

    order = Window.partitionBy("query").orderBy(F.desc("score"), "list")
    nearest = (members.mapInPandas(compare, "query int, list int, score double").where("score >= -2")
               .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).toPandas())
    if not len(nearest):
        return 1
    cosines = (wanted @ centres.T)[nearest["query"]]
    needed = 1 + (cosines > cosines[np.arange(len(nearest)), nearest["list"]][:, None]).sum(1)
    return int(np.quantile(needed, RECALL, method="higher"))


def scan_members(members: np.ndarray, turned: np.ndarray, chosen: np.ndarray, query: np.ndarray,
                 turned_query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions and cosines of up to ``k`` of the nearest ``chosen`` members, first come first on ties."""
    dims = turned.shape[1]
    best, scores = np.zeros(0, int), np.zeros(0)
    for at in range(0, len(chosen), STEP):
        alive = chosen[at:at + STEP]
        if len(best) == k:
            limit = max(2 - 2 * scores[-1], 0.0) + 1e-9
            part = np.zeros(len(alive))
            for d in range(0, dims, BLOCK):
                gap = turned[alive, d:d + BLOCK] - turned_query[d:d + BLOCK]
                part += (gap * gap).sum(1)
                seen = min(d + BLOCK, dims)
                slack = (1 + EPSILON / seen ** 0.5) ** 2 if seen < dims else 1.0
                stay = part <= limit * slack * seen / dims + 1e-9
                alive, part = alive[stay], part[stay]
                if not len(alive):
                    break
        found = np.concatenate((best, alive))
        cosines = np.concatenate((scores, (members[alive] * query).sum(1)))
        order = np.lexsort((found, -cosines))[:k]
        best, scores = found[order], cosines[order]
    return best, scores


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = 5, id_col: str = "vec_id",
                    vector_col: str = "embedding", probes: int = PROBES) -> DataFrame:
    """``query_id``, ``rank`` from 1, the neighbour's id and ``score``, the cosine in double precision.

    Every row is a candidate for all queries but its own id. Null and zero vectors and
    those with null or non-finite components take no part, nor do rows with a null id
    or another number of dimensions than most have. Ties go to the smaller id; repeated
    rows count once. An empty table gives no rows. Every query looks into ``probes`` lists,
    or more if the table needs them.
    """
    spark = vectors.sparkSession
    kind = vectors.schema[id_col].dataType.simpleString()
    rows = vectors.select(vectors[id_col].alias("id"), vectors[vector_col].cast("array<double>").alias("v"),
                          F.coalesce(is_query, F.lit(False)).alias("q")).where(F.col("id").isNotNull() & usable(F.col("v")))
    sizes = rows.groupBy(F.size("v").alias("dims")).count().orderBy(F.desc("count"), "dims").first()
    if sizes is None:
        return spark.createDataFrame([], f"query_id {kind}, rank int, {id_col} {kind}, score double")
    dims, total = sizes
    rows = rows.where(F.size("v") == dims)
    sample = rows.select("v").orderBy(F.xxhash64("id"), "id").limit(SAMPLE_ROWS).toPandas()["v"]
    lists = int(np.clip(total ** 0.5, 1, min(MOST_LISTS, 1 + total // 500)))
    centres = fit_centroids(_unit(np.stack(sample)), lists)
    rotation = np.linalg.qr(np.random.default_rng(7).normal(size=(dims, dims)))[0]

    def assign(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for f in frames:
            if len(f):
                f["list"] = (_unit(np.stack(f["v"])) @ centres.T).argmax(1).astype(np.int32)
                yield f

    listed = materialize(rows.mapInPandas(assign, f"id {kind}, v array<double>, q boolean, list int"), "vector-lists")
    probes = max(probes, measure_probes(listed, listed.where("q"), centres, k))
    buckets = min(len(centres), max(BUCKETS, -(-total // GROUP_MEMBERS)))

    def ask(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for f in frames:
            if len(f):
                f["buckets"] = [np.unique(np.flatnonzero(p) % buckets).astype(np.int32)
                                for p in probed_lists(_unit(np.stack(f["v"])), centres, probes)]
                yield f

    members = listed.select((F.col("list") % buckets).alias("bucket"), "list", "id", "v")
    queries = materialize(listed.where("q").select("id", "v").mapInPandas(ask, f"id {kind}, v array<double>, buckets array<int>"),
                          "vector-queries").select(F.explode("buckets").alias("bucket"), "id", "v")

    def parts(table: DataFrame, size: int) -> Column:
        """Groups that each bucket needs."""
        counts = {r["bucket"]: -(-r["count"] // size) for r in table.groupBy("bucket").count().collect()}
        return F.element_at(F.lit([counts.get(i, 1) for i in range(buckets)]), F.col("bucket") + 1)

    member_parts, query_parts = parts(members, GROUP_MEMBERS), parts(queries, GROUP_QUERIES)
    own, other = F.pmod(F.xxhash64("id"), F.col("n")), F.explode(F.sequence(F.lit(0), F.col("m") - 1))
    members = (members.withColumns({"n": member_parts, "m": query_parts}).withColumn("mp", own).withColumn("qp", other)
               .select("bucket", "mp", F.col("qp").cast("long"), "list", "id", "v"))
    queries = (queries.withColumns({"n": query_parts, "m": member_parts}).withColumn("qp", own).withColumn("mp", other)
               .select("bucket", F.col("mp").cast("long"), "qp", "id", "v"))

    def search(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(left) and len(right):
            left = left.drop_duplicates("id").sort_values("id")
            ids, lists_, rows_ = left["id"].to_numpy(), left["list"].to_numpy(), _unit(np.stack(left["v"]))
            asked = right.drop_duplicates("id")
            wanted = _unit(np.stack(asked["v"]))
            turned, turned_queries = rows_ @ rotation, wanted @ rotation
            probed = probed_lists(wanted, centres, probes)
            for key, q, tq, p in zip(asked["id"], wanted, turned_queries, probed, strict=True):
                at, score = scan_members(rows_, turned, np.flatnonzero(p[lists_]), q, tq, k + 1)
                found += [(key, ids[i], s) for i, s in zip(at, score, strict=True) if ids[i] != key][:k]
        return pd.DataFrame(found, columns=["query_id", "id", "score"])

    keys = ["bucket", "mp", "qp"]
    found = (members.groupBy(*keys).cogroup(queries.groupBy(*keys))
             .applyInPandas(search, f"query_id {kind}, id {kind}, score double"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", F.col("id").alias(id_col), "score"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one."""
    vectors = read_table(spark, folder, "embeddings")
    return nearest_vectors(vectors, vectors["vec_id"] % 50 == 0)
