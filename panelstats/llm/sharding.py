"""Shards of near equal bytes from a k-d tree over document metadata.

Every node of the tree is split along its widest metadata dimension at the weighted
median, bytes being the weights, until the leaves reach the target size. A median is
found by narrowing a range of values: each pass sums bytes per sub-range over the
whole table and keeps the sub-range that holds the median. Rows that agree in the
dimension are ordered by the hash of their text and then of their id, so a value that
a third of all rows share can still be split, and equal texts lie side by side.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelstats.session import join_small, materialize
from panelstats.sources.tables import read_table

SUB_RANGES = 1024
ROWS_PER_CHUNK = 100_000


@dataclass
class Split:
    """Rows below (value, tie) in ``dim`` go to the lower half of the node's shards."""

    dim: str
    value: int = 0
    tie: int = 0

    def goes_low(self) -> Column:
        value = F.col(self.dim)
        return (value < self.value) | ((value == self.value) & (F.col("_tie") < self.tie))


Tree = dict[tuple[int, int], Split]


def number_values(docs: DataFrame, column: str) -> DataFrame:
    """``_value`` and ``_number`` of the column's distinct values; numbers rise as the values do."""
    values = docs.select(docs[column].cast("string").alias("_value")).where("_value is not null").distinct()
    return materialize(values.orderBy("_value").withColumn("_number", F.monotonically_increasing_id()), "shard-values")


def _halves(first: int, last: int) -> tuple[tuple[int, int], tuple[int, int]]:
    middle = (first + last + 1) // 2
    return (first, middle - 1), (middle, last)


def _node(tree: Tree, first: int, last: int) -> Column:
    """First shard of the tree node that a row has reached."""
    if (first, last) not in tree:
        return F.lit(first)
    low, high = _halves(first, last)
    return F.when(tree[first, last].goes_low(), _node(tree, *low)).otherwise(_node(tree, *high))


def _per_node(values: dict[int, Column]) -> Column:
    chosen = F.lit(None).cast("long")
    for node, value in values.items():
        chosen = F.when(F.col("_node") == node, value).otherwise(chosen)
    return chosen


def _narrow(rows: DataFrame, column: str, wanted: dict[int, float]) -> dict[int, tuple[int, float]]:
    """Per node, the value of ``column`` where the running sum of bytes passes ``wanted``.

    Beside it stand the bytes at that value. ``wanted`` is lowered by the bytes below it.
    """
    found = {r["_node"]: (r["lo"], r["hi"], r["bytes"]) for r in rows.groupBy("_node").agg(
        F.min(column).alias("lo"), F.max(column).alias("hi"), F.sum("size").alias("bytes")).collect()}
    while wide := {node: (lo, hi) for node, (lo, hi, _) in found.items() if lo < hi}:
        parts = (rows.withColumn("_lo", _per_node({n: F.lit(lo) for n, (lo, _) in wide.items()}))
                 .withColumn("_hi", _per_node({n: F.lit(hi) for n, (_, hi) in wide.items()}))
                 .where(F.col(column).between(F.col("_lo"), F.col("_hi")))
                 .withColumn("_part", F.expr(f"({column} - _lo) div ((_hi - _lo) div {SUB_RANGES} + 1)"))
                 .groupBy("_node", "_part")
                 .agg(F.min(column).alias("lo"), F.max(column).alias("hi"), F.sum("size").alias("bytes"))
                 .orderBy("_node", "_part").collect())
        last = {p["_node"]: p for p in parts}
        passed = set()
        for p in parts:
            node = p["_node"]
            if node in passed:
                continue
            if wanted[node] < p["bytes"] or p is last[node]:
                found[node] = (p["lo"], p["hi"], p["bytes"])
                passed.add(node)
            else:
                wanted[node] -= p["bytes"]
    return {node: (lo, size) for node, (lo, _, size) in found.items()}


def build_tree(rows: DataFrame, dims: list[str], shards: int) -> Tree:
    """Splits by node; only a few numbers per tree node reach the driver."""
    tree: Tree = {}
    spread: dict[str, float] = {}
    nodes = [(0, shards - 1)]
    while nodes := [n for n in nodes if n[0] < n[1]]:
        at = rows.withColumn("_node", _node(tree, 0, shards - 1))
        stats = {r["_node"]: r for r in at.groupBy("_node").agg(
            F.sum("size").alias("bytes"),
            *[(F.max(d).cast("double") - F.min(d)).alias(d) for d in dims]).collect()}
        spread = spread or {d: max(1.0, stats[0][d]) if stats else 1.0 for d in dims}
        nodes = [n for n in nodes if n[0] in stats]
        splits = {n: Split(max(dims, key=lambda d, r=stats[n[0]]: r[d] / spread[d])) for n in nodes}
        wanted = {first: stats[first]["bytes"] * (_halves(first, last)[1][0] - first) / (last - first + 1)
                  for first, last in nodes}
        if nodes:
            at = at.withColumn("_value", _per_node({n[0]: F.col(s.dim) for n, s in splits.items()}))
            at = at.where("_value is not null")
            values = _narrow(at, "_value", wanted)
            same = F.col("_value") == _per_node({n: F.lit(v) for n, (v, _) in values.items()})
            ties = _narrow(at.where(same), "_tie", wanted)
            for n, split in splits.items():
                tie, size = ties[n[0]]
                split.value, split.tie = values[n[0]][0], tie + (wanted[n[0]] > size / 2)
        tree |= splits
        nodes = [half for n in nodes for half in _halves(*n)]
    return tree


def number_rows(rows: DataFrame, group: str, order: str, total: int) -> DataFrame:
    """``rows`` with ``slot``, gapless from 0 within ``group``; no task sorts a whole group.

    Rows are dealt to chunks by hash, numbered within their chunk and moved up by the
    sizes of the chunks before it.
    """
    chunks = max(1, total // ROWS_PER_CHUNK)
    rows = rows.withColumn("_chunk", F.pmod(F.xxhash64(order, "_tie"), F.lit(chunks)))
    counts = rows.groupBy(group, "_chunk").agg(F.count("*").alias("_n"))
    before = Window.partitionBy(group).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select(group, "_chunk", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    inside = F.row_number().over(Window.partitionBy(group, "_chunk").orderBy(order, "_tie"))
    return (rows.withColumn("_inside", inside).join(starts, [group, "_chunk"])
            .withColumn("slot", F.col("_start") + F.col("_inside") - 1)
            .drop("_chunk", "_start", "_inside"))


def shard_documents(docs: DataFrame, shards: int | None = None, target_bytes: int | None = None,
                    id_col: str = "doc_id", text_col: str = "text",
                    metadata: tuple[str, ...] = ("source", "lang")) -> DataFrame:
    """One row per input row: the id, ``size``, ``text_crc32``, ``shard`` and ``slot``.

    ``size`` is the text's UTF-8 bytes plus one; null texts have size one. Pass either
    the number of shards or the bytes each should reach. Tree dimensions are the size
    and the ``metadata`` columns, whose values are numbered in order, null below all
    others. Equal texts lie side by side where their metadata agree; otherwise they may
    be in different shards. Repeated rows are placed one by one. An empty table gives no
    rows.
    """
    text = F.coalesce(docs[text_col], F.lit(""))
    dims = {"_d_size": F.octet_length(text).cast("long")}
    dims |= {f"_d_{i}": docs[c].cast("string") for i, c in enumerate(metadata)}
    tie = F.xxhash64(text).bitwiseAND(0x7FFFFFFF) * (1 << 32) + F.xxhash64(docs[id_col]).bitwiseAND(0xFFFFFFFF)
    rows = docs.select(
        docs[id_col].alias("_id"), (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"), tie.alias("_tie"),
        *[c.alias(name) for name, c in dims.items()])
    for i, column in enumerate(metadata):
        numbered = join_small(rows, number_values(docs, column), F.col(f"_d_{i}") == F.col("_value"), "left")
        rows = numbered.withColumn(f"_d_{i}", F.coalesce("_number", F.lit(-1))).drop("_value", "_number")
    rows = materialize(rows, "shard-metadata")
    total = rows.agg(F.count("*").alias("n"), F.coalesce(F.sum("size"), F.lit(0)).alias("bytes")).first()
    if shards is None:
        shards = max(1, round(total["bytes"] / target_bytes))
    placed = rows.withColumn("shard", _node(build_tree(rows, list(dims), shards), 0, shards - 1).cast("int"))
    placed = placed.select("_id", "size", "text_crc32", "_tie", "shard")
    return number_rows(placed, "shard", "_id", total["n"]).select(
        F.col("_id").alias(id_col), "size", "text_crc32", "shard", F.col("slot").cast("long").alias("slot"))


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 16 shards of near equal bytes, with their place in the shard."""
    placed = shard_documents(read_table(spark, folder, "documents"), shards=16)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))
