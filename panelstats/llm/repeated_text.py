"""Remove long passages that occur more than once, found by sorting suffixes.

A passage counts from 200 bytes on, and every byte that lies in a repeated 200-byte string
goes. Sorting all suffixes of a corpus would move each text many times over, so suffixes are
first brought together by content. Of every window of 200 bytes the 100-byte string with the
least hash is its anchor. Equal windows have equal anchors at equal places, and neighbouring
windows mostly share theirs: they form a run.

Only runs whose anchor occurs again go on. Runs that are repeated as a whole, like the inside
of a passage, are settled by counting. The others lie at the ends of passages. They are sorted
among those with the same anchor, once by what follows from the anchor on and once backwards
by what comes before it. The sort is a mergesort that compares two suffixes by the longest
extension they share; binary search over polynomial prefix hashes finds it in a few steps.
Neighbours in the finished order are compared byte by byte, so a collision can't go unseen.
Both orders together tell which windows of a run are repeated.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelstats.llm.keyfilter import build_filter, mark_members
from panelstats.session import materialize
from panelstats.sources.tables import read_table

PASSAGE = 200
ANCHOR = 100
# Bytes of text that are hashed at once. Longer texts are cut into overlapping pieces.
SLICE_BYTES = 1 << 21
# Low bits that hold a place in a slice.
PLACES = (1 << 23) - 1
# Positions of the bitmaps of anchors that reach every task; 16 MB each.
MAP_BITS = 27
# Runs that are sorted in one task. Anchors with more different runs than that are settled
# by the hashes of their single windows, which spread over all tasks.
GROUP_RUNS = 50_000


def _positions(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers from each start on, as many as its length, one after the other."""
    before = np.cumsum(lengths) - lengths
    return np.arange(lengths.sum()) + np.repeat(starts - before, lengths)


class PrefixHashes:
    """Hashes of any part of a text in one step, from polynomial prefix sums modulo 2 ** 64."""

    powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def __init__(self, data: np.ndarray, seed: int = 0):
        rng = np.random.default_rng(seed)
        letters = rng.integers(0, 1 << 64, 256, np.uint64, endpoint=False)
        base = int(rng.integers(1 << 62, 1 << 63)) * 2 % (1 << 64) + 1
        up, down = self.powers.get(seed, (np.zeros(0, np.uint64),) * 2)
        if len(up) <= len(data):
            up, down = (np.cumprod(np.append(np.uint64(1), np.full(max(len(data), SLICE_BYTES), b, np.uint64)), dtype=np.uint64)
                        for b in (base, pow(base, -1, 1 << 64)))
            self.powers[seed] = up, down
        self.down = down
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(letters[data] * up[:len(data)], dtype=np.uint64, out=self.sums[1:])

    def __call__(self, start: np.ndarray | slice, end: np.ndarray | slice) -> np.ndarray:
        return (self.sums[end] - self.sums[start]) * self.down[start]


def _mixed(hashes: np.ndarray) -> np.ndarray:
    hashes = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return hashes ^ (hashes >> np.uint64(32))


def find_runs(data: np.ndarray, borders: np.ndarray, hashes: PrefixHashes) -> tuple[np.ndarray, ...]:
    """First and last window start of each run, its anchor's position, and hashes of anchor and run.

    ``borders`` are the ends of the texts in ``data``; no window crosses them.
    """
    none = np.zeros(0, np.int64)
    windows = len(data) - PASSAGE + 1
    if windows < 1:
        return none, none, none, none, none
    grams = _mixed(hashes(slice(0, len(data) - ANCHOR + 1), slice(ANCHOR, len(data) + 1)))
    # Places fill the low bits, so the leftmost of equal hashes is the least.
    least = (grams & ~np.uint64(PLACES)) | np.arange(len(grams), dtype=np.uint64)
    width, reach = 1, PASSAGE - ANCHOR + 1
    while 2 * width <= reach:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    if width < reach:
        least = np.minimum(least[:len(least) - (reach - width)], least[reach - width:])
    anchor = (least & np.uint64(PLACES)).astype(np.int64)
    inside = np.ones(windows, bool)
    for end in borders.tolist():
        inside[max(0, end - PASSAGE + 1):end] = False
    starts = np.flatnonzero(inside)
    if not len(starts):
        return none, none, none, none, none
    new = np.append(True, (anchor[starts[1:]] != anchor[starts[:-1]]) | (np.diff(starts) > 1))
    first = starts[new]
    last = np.append(starts[np.flatnonzero(new)[1:] - 1], starts[-1])
    at = anchor[first]
    runs = _mixed(hashes(first, last + PASSAGE) + (last - first).astype(np.uint64))
    return first, last, at, grams[at].view(np.int64), runs.view(np.int64)


def _slices(frames: Iterator[pd.DataFrame], slice_bytes: int) -> Iterator[tuple[np.ndarray, np.ndarray, list[tuple[bytes, int, int]]]]:
    """Text bytes in slices, the end of each piece, and per piece its text's digest, its
    place in the text and how often that text comes in the frame. Equal texts come once."""
    for frame in frames:
        texts = frame["text"].value_counts()
        held, size, about = [], 0, []
        for text, copies in zip(texts.index, texts, strict=True):
            raw = text.encode()
            digest = hashlib.md5(raw).digest()
            for at in range(0, max(1, len(raw) - PASSAGE + 1), slice_bytes):
                held.append(raw[at:at + slice_bytes + PASSAGE - 1])
                about.append((digest, at, copies))
                size += len(held[-1])
                if size >= slice_bytes:
                    yield np.frombuffer(b"".join(held), np.uint8), np.cumsum([len(h) for h in held]), about
                    held, size, about = [], 0, []
        if held:
            yield np.frombuffer(b"".join(held), np.uint8), np.cumsum([len(h) for h in held]), about


def _is_marked(bitmap: np.ndarray, keys: np.ndarray) -> np.ndarray:
    at = keys & ((1 << MAP_BITS) - 1)
    return (bitmap[at >> 3] >> (at & 7).astype(np.uint8)) & 1 == 1


def mark_anchors(anchors: DataFrame) -> np.ndarray:
    """A bitmap of fixed size that every anchor of the table passes, and few others."""
    at = F.pmod("anchor", F.lit(1 << MAP_BITS)) + 1
    parts = (anchors.select(at.alias("at")).groupBy(F.bitmap_bucket_number("at").alias("part"))
             .agg(F.bitmap_construct_agg(F.bitmap_bit_position("at")).alias("bits")))
    bitmap = np.zeros(1 << (MAP_BITS - 3), np.uint8)
    for row in parts.collect():
        bitmap[(row["part"] - 1) * 4096:row["part"] * 4096] = np.frombuffer(row["bits"], np.uint8)
    return bitmap


def common_extension(hashes: PrefixHashes, a: np.ndarray, b: np.ndarray, most: np.ndarray) -> np.ndarray:
    """How many bytes from ``a`` and from ``b`` on are the same, up to ``most``, by binary search."""
    low, high = np.zeros(len(a), np.int64), most.copy()
    while (low < high).any():
        middle = (low + high + 1) >> 1
        same = hashes(a, a + middle) == hashes(b, b + middle)
        low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
    return low


def sort_suffixes(data: np.ndarray, start: np.ndarray, length: np.ndarray, group: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The suffixes' order within each group, and what each shares with the one before it.

    ``group`` ascends. The first of a group shares -1. All merges of one width are done at
    once: each suffix finds its place in the neighbouring block by binary search.
    """
    size = np.bincount(group)
    begin = (np.cumsum(size) - size)[group]
    size, place = size[group], np.arange(len(group)) - begin
    padded = np.append(data, 0).astype(np.int16)

    for seed in range(100):
        hashes = PrefixHashes(data, seed)

        def before(a: np.ndarray, b: np.ndarray, ties: np.ndarray) -> np.ndarray:
            """Whether suffix ``a`` comes before ``b``; ``ties`` says what equal ones do."""
            shared = common_extension(hashes, start[a], start[b], np.minimum(length[a], length[b]))
            next_a = np.where(shared < length[a], padded[start[a] + shared], -1)
            next_b = np.where(shared < length[b], padded[start[b] + shared], -1)
            return (next_a < next_b) | ((next_a == next_b) & ties)

        order, width = np.arange(len(group)), 1
        while (active := np.flatnonzero(size > width)).size:
            at = place[active]
            block = at // width
            other = (block ^ 1) * width
            low = np.minimum(other, size[active])
            high = np.minimum(other + width, size[active])
            other = low.copy()
            while (open_ := np.flatnonzero(low < high)).size:
                middle = (low[open_] + high[open_]) >> 1
                less = before(order[begin[active[open_]] + middle], order[active[open_]], block[open_] & 1 == 1)
                low[open_] = np.where(less, middle + 1, low[open_])
                high[open_] = np.where(less, high[open_], middle)
            target = begin[active] + (block & ~1) * width + at % width + low - other
            merged = order.copy()
            merged[target] = order[active]
            order, width = merged, 2 * width

        a, b = order[:-1], order[1:]
        inner = group[1:] == group[:-1]
        shared = np.full(len(order), -1)
        shared[1:][inner] = common_extension(hashes, start[a[inner]], start[b[inner]], np.minimum(length[a], length[b])[inner])
        # Bytes prove the order: what neighbours share is the same, and what follows ascends.
        n = np.maximum(shared[1:], 0)
        next_a = np.where(n < length[a], padded[start[a] + n], -1)
        next_b = np.where(n < length[b], padded[start[b] + n], -1)
        if np.array_equal(data[_positions(start[a], n)], data[_positions(start[b], n)]) and (next_a <= next_b)[inner].all():
            return order, shared
    raise RuntimeError("no hash without collisions found")


def repeated_windows(runs: pd.DataFrame) -> pd.DataFrame:
    """Which windows of different runs are repeated, as ranges of starts within each run.

    ``runs`` has ``anchor``, ``run`` (a hash of all of it), ``back`` (bytes before the
    anchor) and ``data``. A window with its start ``d`` bytes before the anchor is the same
    in two runs that share ``d`` bytes before it and the rest from it on.
    """
    runs = runs.drop_duplicates(["anchor", "run"]).sort_values(["anchor", "run"])
    group = np.cumsum(np.append(True, np.diff(runs["anchor"]) != 0)) - 1
    size, back = runs["data"].str.len().to_numpy(np.int64), runs["back"].to_numpy(np.int64)
    data = np.frombuffer(b"".join(runs["data"]), np.uint8)
    end = np.cumsum(size)
    by_rest, same_rest = sort_suffixes(data, end - size + back, size - back, group)
    # Backwards, a run starts where it ended, and its anchor lies behind the rest.
    by_back, same_back = sort_suffixes(data[::-1].copy(), len(data) - (end - size + back), back, group)
    least = back - (size - PASSAGE)
    found = np.zeros((len(runs), PASSAGE - ANCHOR + 3), bool)
    rest, before = np.zeros(len(runs), np.int64), np.zeros(len(runs), np.int64)
    for d in range(PASSAGE - ANCHOR + 1):
        rest[by_rest] = np.cumsum(same_rest < PASSAGE - d)
        before[by_back] = np.cumsum(same_back < d)
        has = np.flatnonzero((least <= d) & (d <= back))
        _, which, n = np.unique(rest[has] * (len(runs) + 1) + before[has], return_inverse=True, return_counts=True)
        found[has, d + 1] = n[which] > 1
    row, low = np.nonzero(found[:, 1:] & ~found[:, :-1])
    high = np.nonzero(found[:, :-1] & ~found[:, 1:])[1] - 1
    return pd.DataFrame({"anchor": runs["anchor"].to_numpy()[row], "run": runs["run"].to_numpy()[row],
                         "first": back[row] - high, "last": back[row] - low})


def find_repeated_windows(texts: DataFrame, group_runs: int = GROUP_RUNS, slice_bytes: int = SLICE_BYTES) -> DataFrame:
    """``digest`` of a text and ``first`` and ``last`` start of windows that occur elsewhere too."""
    context = texts.sparkSession.sparkContext

    def anchors(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for data, borders, about in _slices(frames, slice_bytes):
            first, _, _, anchor, _ = find_runs(data, borders, PrefixHashes(data))
            copies = np.array([c for *_, c in about])[np.searchsorted(borders, first, side="right")]
            anchor, at = np.unique(anchor, return_inverse=True)
            yield pd.DataFrame({"anchor": anchor, "n": np.bincount(at, copies, len(anchor)).astype(np.int64)})

    again = texts.mapInPandas(anchors, "anchor long, n long").groupBy("anchor").agg(F.sum("n").alias("n")).where("n > 1")
    known = context.broadcast(mark_anchors(again))

    def runs(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for data, borders, about in _slices(frames, slice_bytes):
            first, last, _, anchor, run = find_runs(data, borders, PrefixHashes(data))
            keep = _is_marked(known.value, anchor)
            first, last = first[keep], last[keep]
            piece = np.searchsorted(borders, first, side="right")
            digests, places, copies = map(list, zip(*about, strict=True))
            shift = np.array(places) - np.append(0, borders[:-1])
            yield pd.DataFrame({"anchor": anchor[keep], "run": run[keep], "digest": [digests[p] for p in piece],
                                "at": first + shift[piece], "windows": last - first + 1, "n": np.array(copies)[piece]})

    found = materialize(texts.mapInPandas(runs, "anchor long, run long, digest binary, at long, windows int, n long"), "text-runs")
    counted = materialize(found.groupBy("anchor", "run").agg(F.sum("n").alias("n"), F.first("windows").alias("windows")), "run-counts")
    mixed = materialize(counted.groupBy("anchor").count().where("count > 1"), "mixed-anchors")
    sorted_, hashed = (context.broadcast(mark_anchors(mixed.where(c))) for c in (F.col("count") <= group_runs, F.col("count") > group_runs))

    def contents(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for data, borders, _ in _slices(frames, slice_bytes):
            first, last, at, anchor, run = find_runs(data, borders, PrefixHashes(data))
            keep = np.flatnonzero(_is_marked(sorted_.value, anchor))
            keep = keep[np.unique(run[keep], return_index=True)[1]]
            raw = data.tobytes()
            yield pd.DataFrame({"anchor": anchor[keep], "run": run[keep], "back": at[keep] - first[keep],
                                "data": [raw[a:b + PASSAGE] for a, b in zip(first[keep].tolist(), last[keep].tolist(), strict=True)]})

    def windows(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for data, borders, _ in _slices(frames, slice_bytes):
            hashes, check = PrefixHashes(data), PrefixHashes(data, 1)
            first, last, _, anchor, run = find_runs(data, borders, hashes)
            keep = _is_marked(hashed.value, anchor)
            size = (last - first + 1)[keep]
            at = _positions(first[keep], size)
            yield pd.DataFrame({"anchor": anchor[keep].repeat(size), "run": run[keep].repeat(size),
                                "first": at - first[keep].repeat(size), "a": hashes(at, at + PASSAGE).view(np.int64),
                                "b": check(at, at + PASSAGE).view(np.int64)})

    # Anchors that pass a bitmap by chance are dropped again by the exact join.
    mixed_runs = (texts.mapInPandas(contents, "anchor long, run long, back int, data binary")
                  .join(mixed.where(F.col("count") <= group_runs).select("anchor"), "anchor", "left_semi"))
    groups = max(1, -(-(mixed.where(F.col("count") <= group_runs).agg(F.sum("count")).first()[0] or 0) // group_runs))
    parts = (mixed_runs.groupBy(F.pmod(F.xxhash64("anchor"), F.lit(4 * groups)))
             .applyInPandas(repeated_windows, "anchor long, run long, first int, last int"))
    whole = counted.where("n > 1").select("anchor", "run", F.lit(0).alias("first"), (F.col("windows") - 1).alias("last"))
    parts = parts.join(whole, ["anchor", "run"], "left_anti").union(whole)
    if not mixed.where(F.col("count") > group_runs).isEmpty():
        single = materialize(texts.mapInPandas(windows, "anchor long, run long, first int, a long, b long"), "single-windows")
        twice = single.groupBy("a", "b").count().where("count > 1").select("a", "b")
        parts = parts.union(single.join(twice, ["a", "b"]).select("anchor", "run", "first", F.col("first").alias("last")).distinct())
    parts = materialize(parts, "repeated-windows")
    return (found.select("anchor", "run", "digest", "at").join(parts, ["anchor", "run"])
            .select("digest", (F.col("at") + F.col("first")).alias("first"), (F.col("at") + F.col("last")).alias("last")))


def remove_repeated_text(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         group_runs: int = GROUP_RUNS, slice_bytes: int = SLICE_BYTES) -> DataFrame:
    """One row per input row: the id, ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept``, the bytes that stay.

    Texts are UTF-8 bytes. Every byte goes that lies in a 200-byte string which also starts
    elsewhere in any text, the same one included; all copies go. ``n_spans`` counts the gaps
    that this leaves. ``kept`` is binary, since a gap can start inside a character. Null
    texts are empty; repeated rows are copies of each other; ids don't matter. An empty
    table gives no rows.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(docs[id_col].alias("id"), F.coalesce(docs[text_col], F.lit("")).alias("text"))
    found = find_repeated_windows(rows.select("text").where(F.octet_length("text") >= PASSAGE), group_runs, slice_bytes)
    # A text has at most as many windows as bytes; equal texts are folded by the set.
    spans = materialize(found.groupBy("digest").agg(F.collect_set(F.struct("first", "last")).alias("spans")), "text-spans")

    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            out = []
            for key, text, found in zip(frame["id"], frame["text"], frame["spans"], strict=True):
                data = np.frombuffer(text.encode(), np.uint8)
                steps = np.zeros(len(data) + 1, np.int64)
                for span in () if found is None else found:
                    steps[span["first"]] += 1
                    steps[span["last"] + PASSAGE] -= 1
                gone = np.cumsum(steps[:-1]) > 0
                starts = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
                out.append((key, len(data), int(gone.sum()), starts, data[~gone].tobytes()))
            yield pd.DataFrame(out, columns=["id", "n_bytes", "n_removed", "n_spans", "kept"])

    digest: Column = F.unhex(F.md5("text"))
    rows = mark_members(rows.withColumn("digest", digest), build_filter(spans.select("digest")), [F.col("digest")], "_cut")
    # Only texts that lose something meet their spans; the others stay where they are.
    changed = rows.where("_cut").join(spans, "digest", "left").select("id", "text", "spans")
    changed = changed.mapInPandas(cut, f"id {kind}, n_bytes long, n_removed long, n_spans long, kept binary")
    same = rows.where("not _cut").select("id", F.octet_length("text").cast("long").alias("n_bytes"), F.lit(0).cast("long").alias("n_removed"),
                                         F.lit(0).cast("long").alias("n_spans"), F.col("text").cast("binary").alias("kept"))
    return changed.union(same).withColumnRenamed("id", id_col)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What every document loses with passages that occur more than once, and a hash of what it keeps."""
    kept = remove_repeated_text(read_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
