"""Near duplicates of texts by bottom-k sketches of their word shingles.

One hash function orders all shingles; the k smallest of a document are its sketch.
Inverted lists of retained values show which documents overlap, the sketch of two
documents' union estimates their similarity, and the full shingle sets confirm it.

Only a document's rarest sketch values are listed: two similar sketches share so many
values that they must share one of those, while a passage that many documents quote
stays out of the lists. Copies of the same set are folded into one. In lists of many
near copies, every document is first compared with the list's centre. For what is then
still in different components, sketches are too coarse: a text with many edits looks as
if it may be similar to each of a large family. So those documents are listed again by
their whole sets, with exact counts of how common each shingle is between components, and
only what shares a rare enough one is compared pair by pair. So every link between
components is found, and no group emits all its pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelstats.llm.keyfilter import build_filter, mark_members
from panelstats.session import materialize, small_batches
from panelstats.sources.tables import read_table

WORDS = 5
# Similarity in percent: linked if 100 * shared >= SIMILAR * union.
SIMILAR = 75
SKETCH = 256
# Standard errors by which a sketch may fall short of the similarity it estimates.
SLACK = 5.0
# Cells that count how common the sketch values are.
HEAT_CELLS = 1 << 20
CENTRE_ROUNDS = 2
# Centres that a document outside its lists' main components tries in one round.
TRIES = 8
# One in so many sketch values tells which documents may have a similar one in another component.
PART = 4
# Sets up to this size are looked at whole at once, a part of them would say too little.
SMALL_SET = 100


def shingle_hashes(text: str, words: int = WORDS) -> np.ndarray:
    """Sorted distinct hashes of a text's word shingles; short texts are one shingle."""
    hashes = np.array([xxhash.xxh3_64_intdigest(w) for w in text.encode().lower().split()], np.uint64)
    size = min(words, len(hashes))
    if not size:
        return hashes
    out = np.full(len(hashes) - size + 1, size, np.uint64)
    for i in range(size):
        out = (out ^ hashes[i:len(out) + i]) * np.uint64(0x9E3779B97F4A7C15)
        out ^= out >> np.uint64(29)
    return np.unique(out * np.uint64(0xBF58476D1CE4E5B9))


def _least_shared(size: int, kept: int) -> int:
    """Fewest sketch values that a document shares with any similar one."""
    if size * 100 <= SKETCH * SIMILAR:
        return -(-size * SIMILAR // 100)
    share = SIMILAR / 100
    # A sketch that holds much of its set varies less than a sample of a large one would.
    largest = size / share
    drawn = (largest - SKETCH) / (largest - 1) if kept == SKETCH else 1
    return max(1, int(share * kept - SLACK * (share * (1 - share) * kept * drawn) ** 0.5))


def _map(df: DataFrame, row: Callable[[pd.DataFrame], pd.DataFrame], schema: str) -> DataFrame:
    def each(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield row(frame)

    return df.mapInPandas(each, schema)


def sketch_documents(docs: DataFrame, kind: str) -> DataFrame:
    """``id``, ``size`` of the shingle set, ``same`` (a hash of the whole set) and ``sketch``."""

    def sketch(frame: pd.DataFrame) -> pd.DataFrame:
        rows = []
        for key, text in zip(frame["id"], frame["text"], strict=True):
            s = shingle_hashes(text)
            rows.append((key, len(s), xxhash.xxh3_64_intdigest(s.tobytes()) >> 1, s[:SKETCH].tobytes()))
        return pd.DataFrame(rows, columns=["id", "size", "same", "sketch"])

    return _map(docs, sketch, f"id {kind}, size long, same long, sketch binary")


def _cells(values: np.ndarray) -> np.ndarray:
    return (values * np.uint64(0xD6E8FEB86659FD93) >> np.uint64(44)).astype(np.int64)


def value_heat(sketches: DataFrame) -> np.ndarray:
    """How many sketches hold a value of each cell, over all documents."""

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen = np.zeros(HEAT_CELLS, np.int64)
        for frame in frames:
            seen += np.bincount(_cells(np.frombuffer(b"".join(frame["sketch"]), np.uint64)), minlength=HEAT_CELLS)
        cell = np.flatnonzero(seen)
        for at in range(0, len(cell), 1 << 17):
            part = cell[at:at + (1 << 17)]
            yield pd.DataFrame({"cell": part.astype(np.int32), "n": seen[part]})

    # As Arrow columns the counts take a few MB here, as rows some hundred.
    found = sketches.select("sketch").mapInPandas(count, "cell int, n long").groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    heat = np.zeros(HEAT_CELLS, np.int32)
    heat[found["cell"].to_numpy()] = np.minimum(found["n"].to_numpy(), np.iinfo(np.int32).max)
    return heat


def inverted_lists(sketches: DataFrame, kind: str) -> DataFrame:
    """``value``, ``id``, ``size`` and ``at`` for each document's rarest sketch values.

    ``at`` is the value's place in the document's sketch, from the rarest on.
    """
    heat = sketches.sparkSession.sparkContext.broadcast(value_heat(sketches))

    def rare(frame: pd.DataFrame) -> pd.DataFrame:
        keys, sizes, values, places = [], [], [], []
        for key, size, sketch in zip(frame["id"], frame["size"], frame["sketch"], strict=True):
            s = np.frombuffer(sketch, np.uint64)
            order = np.lexsort((s, heat.value[_cells(s)]))
            values.append(s[order[:len(s) - _least_shared(size, len(s)) + 1]])
            keys += [key] * len(values[-1])
            sizes += [size] * len(values[-1])
            places.append(np.arange(len(values[-1])))
        return pd.DataFrame({"value": np.concatenate(values or [np.zeros(0, np.uint64)]).view(np.int64),
                             "id": keys, "size": sizes, "at": np.concatenate(places or [np.zeros(0, int)])})

    return _map(sketches.select("id", "size", "sketch"), rare, f"value long, id {kind}, size long, at int")


def _may_link(a: str, b: str, sketched: bool = True) -> Column:
    """Whether documents ``a`` and ``b`` (structs of a list's rows) can be similar.

    ``at`` is a place in the sketch, or in the whole set if they aren't ``sketched``.

    Similar sets share a number of values that follows from both sizes. The first of
    these in the common order has all the others behind it, so a value that comes later
    than that in either sketch needn't bring the two together: the first one does.
    """
    sizes = F.col(f"{a}.size"), F.col(f"{b}.size")
    low, high, both = F.least(*sizes), F.greatest(*sizes), sizes[0] + sizes[1]
    shared = F.ceil(SIMILAR * both / (100 + SIMILAR))
    whole = (F.col(f"{a}.at") <= sizes[0] - shared) & (F.col(f"{b}.at") <= sizes[1] - shared)
    if not sketched:
        return (100 * low >= SIMILAR * high) & whole
    share = SIMILAR * both / ((100 + SIMILAR) * high)
    drawn = (high - SKETCH) / (high - 1)
    part = F.greatest(f"{a}.at", f"{b}.at") <= SKETCH * (1 - share) + SLACK * F.sqrt(share * (1 - share) * SKETCH * drawn)
    return (100 * low >= SIMILAR * high) & F.when(high <= SKETCH, whole).when(low > SKETCH, part).otherwise(True)


def _rows_of(table: DataFrame, pairs: DataFrame) -> DataFrame:
    """The rows of the documents in ``pairs``, and by chance a few others.

    The ids reach the table as a bitmap, so texts and sketches of other documents are
    never shuffled.
    """
    ids = pairs.select(F.col("a").alias("id")).union(pairs.select("b"))
    return mark_members(table, build_filter(ids), [table["id"]], "_named").where("_named").drop("_named")


def _shared(a: np.ndarray, b: np.ndarray) -> int:
    return len(np.intersect1d(a, b, assume_unique=True))


def confirm_links(pairs: DataFrame, sketches: DataFrame, docs: DataFrame, kind: str) -> DataFrame:
    """The pairs (``a``, ``b``) whose full shingle sets are similar.

    Sketches that hold the whole set decide at once. Otherwise pairs whose union sketch
    is far below the similarity go, and the texts of the rest are shingled again.
    """

    def estimate(frame: pd.DataFrame) -> pd.DataFrame:
        sure = []
        for na, nb, sa, sb in zip(frame["size_a"], frame["size_b"], frame["sketch_a"], frame["sketch_b"], strict=True):
            a, b = np.frombuffer(sa, np.uint64), np.frombuffer(sb, np.uint64)
            if max(na, nb) <= SKETCH:
                both = _shared(a, b)
                sure.append(2 * (100 * both >= SIMILAR * (na + nb - both)))
            else:
                union = np.union1d(a, b)[:SKETCH]
                both = len(np.intersect1d(np.intersect1d(union, a, True), b, True))
                share = SIMILAR / 100
                sure.append(int(both >= share * len(union) - SLACK * (share * (1 - share) * len(union)) ** 0.5))
        return pd.DataFrame({"a": frame["a"], "b": frame["b"], "sure": sure})

    def exact(frame: pd.DataFrame) -> pd.DataFrame:
        keep = []
        for sa, sb in zip(frame["set_a"], frame["set_b"], strict=True):
            a, b = np.frombuffer(sa, np.uint64), np.frombuffer(sb, np.uint64)
            both = _shared(a, b)
            keep.append(100 * both >= SIMILAR * (len(a) + len(b) - both))
        return frame.loc[keep, ["a", "b"]]

    def full(frame: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"id": frame["id"], "set": [shingle_hashes(t).tobytes() for t in frame["text"]]})

    def side(table: DataFrame, name: str) -> DataFrame:
        return table.select(*[F.col(c).alias(name if c == "id" else f"{c}_{name}") for c in table.columns])

    looks = _rows_of(sketches.select("id", "size", "sketch"), pairs)
    tried = materialize(_map(pairs.join(side(looks, "a"), "a").join(side(looks, "b"), "b"), estimate,
                             f"a {kind}, b {kind}, sure int").where("sure > 0"), "near-tried")
    unsure = tried.where("sure = 1").select("a", "b")
    sets = materialize(_map(_rows_of(docs, unsure), full, f"id {kind}, set binary"), "near-sets")
    checked = _map(unsure.join(side(sets, "a"), "a").join(side(sets, "b"), "b"), exact, f"a {kind}, b {kind}")
    return materialize(tried.where("sure = 2").select("a", "b").union(checked), "near-links")


def connect(links: DataFrame) -> DataFrame:
    """``id`` and ``component``, the smallest id reachable, for every linked id but that one.

    Alternates large-star and small-star steps until nothing changes.
    """
    links = links.select(F.greatest("a", "b").alias("id"), F.least("a", "b").alias("component")).where("id <> component")
    links, before = materialize(links.distinct(), "components"), None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("id", "component").cast("decimal(38,0)"))).first()
        if state == before:
            return links
        before = state
        both = links.union(links.select("component", "id"))
        least = both.groupBy("id").agg(F.least(F.min("component"), F.col("id")).alias("least"))
        large = both.join(least, "id").where("component > id").select(F.col("component").alias("id"),
                                                                     F.col("least").alias("component"))
        least = large.groupBy("id").agg(F.min("component").alias("least"))
        small = large.join(least, "id").where("component <> least").select(
            F.col("component").alias("id"), F.col("least").alias("component"))
        links = materialize(small.union(least).distinct(), "components")


def _with_component(lists: DataFrame, links: DataFrame) -> DataFrame:
    """Rows of the lists that still hold several components."""
    rows = lists.join(connect(links), "id", "left").withColumn("component", F.coalesce("component", "id"))
    mixed = rows.groupBy("value").agg(F.min("component").alias("lo"), F.max("component").alias("hi")).where("lo < hi")
    return materialize(rows.join(mixed.select("value"), "value"), "near-open-lists")


def _tag_main(rows: DataFrame) -> DataFrame:
    """``in_main`` says whether a row belongs to the component that its list holds most of.

    Among equals it is the one with the least edited document, see ``find_links``.
    """
    main = (rows.groupBy("value", "component").agg(F.count("*").alias("n"), F.min("at").alias("at"))
            .groupBy("value").agg(F.max_by("component", F.struct("n", -F.col("at"), "component")).alias("main")))
    return rows.join(main, "value").withColumn("in_main", F.col("component") == F.col("main")).drop("main")


def _between_components(sets: DataFrame, components: DataFrame, enough: Column) -> DataFrame:
    """``value``, ``id``, ``same``, ``size``, ``component`` and ``at`` of values that several components hold.

    ``sets`` has ``id``, ``same``, ``size`` and ``values``. Only documents whose number of
    such values, ``common``, is ``enough`` are left. ``at`` is a value's place in its set:
    first come those of one component, then the rarest.
    """
    rows = sets.join(components, "id").select("id", "same", "size", "component", F.explode("values").alias("value"))
    held = rows.groupBy("value").agg(F.count("*").alias("n"), F.min("component").alias("lo"), F.max("component").alias("hi"))
    of = Window.partitionBy("id", "same")
    return (rows.join(held.where("lo < hi").select("value", "n"), "value")
            .withColumn("common", F.count("*").over(of)).where(enough)
            .withColumn("at", F.col("size") - F.col("common") + F.row_number().over(of.orderBy("n", "value")) - 1)
            .drop("n", "common"))


def whole_lists(docs: DataFrame, sketches: DataFrame, components: DataFrame, kind: str) -> DataFrame:
    """Inverted lists of whole sets, for documents that may be similar to one of another component.

    A document needs a share of its values in other components for that. A part of the
    sketches tells most of those that haven't, so only the texts of the rest are read.
    """
    schema = f"id {kind}, same long, size long, values array<long>"

    def part(frame: pd.DataFrame) -> pd.DataFrame:
        sets = [np.frombuffer(s, np.uint64) for s in frame["sketch"]]
        sets = [s[s % np.uint64(PART) == 0].view(np.int64) for s in sets]
        return pd.DataFrame({"id": frame["id"], "same": frame["same"], "size": [len(s) for s in sets], "values": sets})

    def full(frame: pd.DataFrame) -> pd.DataFrame:
        sets = [shingle_hashes(t) for t in frame["text"]]
        return pd.DataFrame({"id": frame["id"], "same": [xxhash.xxh3_64_intdigest(s.tobytes()) >> 1 for s in sets],
                             "size": [len(s) for s in sets], "values": [s.view(np.int64) for s in sets]})

    def members(table: DataFrame, ids: DataFrame) -> DataFrame:
        return mark_members(table, build_filter(ids), [table["id"]], "_open").where("_open").drop("_open")

    share, size = SIMILAR / 100, F.col("size")
    looks = members(sketches, components.select("id"))
    likely = _between_components(_map(looks.select("id", "same", "sketch"), part, schema), components,
                                 F.col("common") >= share * size - SLACK * F.sqrt(share * (1 - share) * size))
    small = looks.where(F.col("size") <= SMALL_SET)
    chosen = materialize(components.join(likely.select("id").union(small.select("id")).distinct(), "id", "left_semi"), "near-likely")

    enough = 100 * F.col("common") >= SIMILAR * size
    lists = materialize(_between_components(_map(members(docs, chosen.select("id")), full, schema), chosen, enough), "near-whole-lists")
    return lists.where(100 * (size - F.col("at")) >= SIMILAR * size)


def find_links(docs: DataFrame, sketches: DataFrame, kind: str) -> DataFrame:
    """Links (``a``, ``b``) that connect every two similar documents, directly or by others."""
    lists = materialize(inverted_lists(sketches, kind), "near-lists")
    shared = lists.groupBy("value").count().where("count > 1").select("value")
    rows = materialize(lists.join(shared, "value").withColumn("component", F.col("id")), "near-open-lists")
    links = docs.sparkSession.createDataFrame([], f"a {kind}, b {kind}")

    for turn in range(CENTRE_ROUNDS):
        # Every list has a centre in its main component. Where few rarer values come before the shared one, a
        # document has few edits of its own, so most of its family is similar to it.
        tagged = _tag_main(rows)
        centres = tagged.where("in_main").groupBy("value").agg(
            F.min_by(F.struct("id", "size", "at"), F.struct("at", F.xxhash64("id", F.lit(turn)))).alias("b"))
        tries = (tagged.where("not in_main").select("value", F.struct("id", "size", "at").alias("a"))
                 .join(centres, "value").where(_may_link("a", "b"))
                 .groupBy(F.col("a.id").alias("a"), F.col("b.id").alias("b")).count())
        # The first round has all documents try one centre; later ones have the rest try more.
        best = Window.partitionBy("a").orderBy(F.desc("count"), F.xxhash64("b", F.lit(turn)))
        tries = tries.withColumn("n", F.row_number().over(best)).where(F.col("n") <= (TRIES if turn else 1))
        new = confirm_links(materialize(tries.select("a", "b"), "near-tries"), sketches, docs, kind)
        if new.isEmpty():
            break
        links = materialize(links.union(new), "near-links")
        rows = _with_component(rows.select("value", "id", "size", "at"), links)

    # What is left is compared in full: all rows outside a list's main component with all others of the list.
    components = materialize(rows.select("id", "component").distinct(), "near-open")
    tagged = _tag_main(whole_lists(docs, sketches, components, kind))
    one = tagged.where("not in_main").select("value", F.struct("id", "size", "at", "component").alias("a"))
    other = tagged.select("value", F.struct("id", "size", "at", "component", "in_main").alias("b"))
    rest = (one.join(other, "value").where("a.component <> b.component and (b.in_main or a.id < b.id)")
            .where(_may_link("a", "b", sketched=False)).select(F.col("a.id").alias("a"), F.col("b.id").alias("b")).distinct())
    return links.union(confirm_links(materialize(rest, "near-tries"), sketches, docs, kind))


def find_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: the id, ``n_shingles``, ``component_id`` and ``kept``.

    Words are runs without ASCII white space, A-Z in lower case. A text of fewer than
    five words is one shingle. Null and empty texts have no shingle and are linked with
    nothing, not even each other. ``component_id`` is the smallest id reachable over
    links and ``kept`` marks it. Rows that repeat an id count as one document. Rows
    with a null id are linked with nothing and kept. An empty table gives no rows.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    texts = docs.select(docs[id_col].alias("id"), F.coalesce(docs[text_col], F.lit("")).alias("text"))
    with small_batches(docs.sparkSession):
        rows = materialize(sketch_documents(texts, kind), "near-sketches")
        known = rows.where("size > 0 and id is not null")
        first = materialize(known.groupBy("same").agg(F.min("id").alias("first")), "near-sets-first")
        copies = known.select("same", F.col("id").alias("a")).join(first, "same").select("a", F.col("first").alias("b")).where("a <> b")
        copies = materialize(copies, "near-copies")
        # A copy that passes the bitmap by chance does no harm: it is linked with its first anyway.
        chosen = mark_members(known, build_filter(first.select("first")), [F.col("id")], "_first").where("_first")
        components = connect(find_links(texts, chosen, kind).union(copies))
    return rows.drop("sketch").join(components, "id", "left").select(
        F.col("id").alias(id_col), F.col("size").alias("n_shingles"), F.coalesce("component", "id").alias("component_id"),
        F.coalesce(F.col("component") == F.col("id"), F.lit(True)).alias("kept"))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """The input's rows with one document of each group of near duplicates."""
    dropped = find_near_duplicates(docs).where("not kept").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near duplicates of every document."""
    return find_near_duplicates(read_table(spark, folder, "documents"))
