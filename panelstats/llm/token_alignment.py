"""Which tokens of two vocabularies stand for the same text, counted over a corpus.

A text is cut by both tokenizers. Where tokens of both end at the same byte, a group
ends; every token of one vocabulary is linked with every token of the other in its group.

The first pass aligns all documents and counts, per task, how many hold each pair of ids.
A minimal perfect hash gives each distinct pair a place of its own, so counts are dense
vectors: every task adds its own up, and the vectors are summed in a tree. The second pass
aligns the documents again and looks their pairs up; the key stored at a place is compared
with the pair, so no other pair can pass for it.

Neither tokenizer joins anything across a single blank or line end between two words. So a
text's alignment is that of its words one after the other, and repeated words are looked up.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelstats.session import materialize
from panelstats.sources.tables import read_table

# A pair's code is its first id times this plus its second.
SECOND_IDS = 1 << 15
# Words that a Python worker remembers, at some 130 bytes each, and words that are encoded at once.
KNOWN_WORDS = 1_000_000
BATCH_WORDS = 4096
# Characters of text that are cut into words at once.
SLICE_CHARS = 1 << 21
# Pairs that a task holds before it folds them, and rows that it returns at once.
HELD_PAIRS = 1 << 22
ROWS = 1 << 18
# Distinct pairs that are looked up in one pass; they take some 12 bytes each on every executor.
TABLE_PAIRS = 1 << 23
# Odd, so that its powers can be divided by modulo 2 ** 64.
HASH_BASE = 0x9E3779B97F4A7C15
# Entries in one piece of a count vector.
PIECE = 1 << 16


def _byte_characters() -> dict[str, int]:
    """The characters by which byte-level vocabularies write bytes: printable ones stand for
    themselves, the others for the characters from U+0100 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


def _positions(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers from each start on, as many as its length, one after the other."""
    before = np.cumsum(lengths) - lengths
    return np.arange(lengths.sum()) + np.repeat(starts - before, lengths)


def _slices(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The rows in slices of at most so many characters, or of one longer text."""
    for frame in frames:
        size = frame["text"].str.len().fillna(0).to_numpy(np.int64)
        start = 0
        while start < len(frame):
            end = max(start + 1, int(np.searchsorted(np.cumsum(size[start:]), SLICE_CHARS, side="right")) + start)
            yield frame[start:end]
            start = end


def _distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return values[np.append(True, values[1:] != values[:-1])] if len(values) else values


class Growing:
    """An array that rows are added to at its end."""

    def __init__(self, kind: type, *shape: int):
        self.data, self.size = np.zeros((1024, *shape), kind), 0

    def add(self, rows: np.ndarray) -> None:
        if self.size + len(rows) > len(self.data):
            grown = np.zeros((max(2 * len(self.data), self.size + len(rows)), *self.data.shape[1:]), self.data.dtype)
            grown[:self.size] = self.rows
            self.data = grown
        self.data[self.size:self.size + len(rows)] = rows
        self.size += len(rows)

    @property
    def rows(self) -> np.ndarray:
        return self.data[:self.size]


@dataclass
class Aligned:
    """Alignments of some words: numbers per word, then pairs and written groups of all in a row."""

    sizes: np.ndarray       # per word: tokens of either kind, groups, links; -1 for no alignment
    n_pairs: np.ndarray
    codes: np.ndarray
    times: np.ndarray
    n_written: np.ndarray
    written: np.ndarray     # each group as ``a1,a2|b1;`` in ASCII


class WordAligner:
    """Aligns words by a byte-level vocabulary and by a SentencePiece model."""

    def __init__(self, byte_path: str, piece_path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self.first = Tokenizer.from_file(byte_path)
        self.first.encode_special_tokens = True
        self.second = SentencePieceProcessor(model_file=piece_path)
        to_byte = _byte_characters()
        vocabulary = self.first.get_vocab()
        self.first_bytes = [b""] * (max(vocabulary.values()) + 1)
        for token, i in vocabulary.items():
            self.first_bytes[i] = bytes(to_byte[c] for c in token if c in to_byte)
        pieces = range(self.second.get_piece_size())
        self.second_bytes = [bytes([int(p[3:5], 16)]) if self.second.is_byte(i) else p.replace("▁", " ").encode()
                             for i, p in ((i, self.second.id_to_piece(i)) for i in pieces)]
        self.first_sizes = np.array([len(b) for b in self.first_bytes])
        self.second_sizes = np.array([len(b) for b in self.second_bytes])
        # Every id in decimal with each mark behind it, padded with zero bytes.
        numbers = max(len(self.first_bytes), len(self.second_bytes))
        self.numbers = np.array([[f"{i}{m}".encode() for i in range(numbers)] for m in ",|;"])
        self.numbers = self.numbers.view(np.uint8).reshape(3, numbers, -1)

    def align(self, words: list[bytes]) -> Aligned | None:
        """The words' alignments; the first word starts with a blank. None if the tokens' bytes
        aren't those of the words."""
        data = b"".join(words)
        text = data.decode()
        a = self.first.encode_batch_fast([text], add_special_tokens=False)[0].ids
        b = self.second.encode(text[1:])
        if b"".join(map(self.first_bytes.__getitem__, a)) != data or b"".join(map(self.second_bytes.__getitem__, b)) != data:
            return None
        a, b = np.array(a), np.array(b)
        at_a, at_b = np.zeros(len(data) + 1, bool), np.zeros(len(data) + 1, bool)
        ends_a, ends_b = np.cumsum(self.first_sizes[a]), np.cumsum(self.second_sizes[b])
        at_a[ends_a] = at_b[ends_b] = True
        both = at_a & at_b
        ends, before = np.flatnonzero(both), np.cumsum(both)
        group_a, group_b = before[ends_a - 1], before[ends_b - 1]
        word_of = np.searchsorted(np.cumsum([len(w) for w in words]), ends)

        def per_word(values: np.ndarray, weights: np.ndarray | None = None) -> np.ndarray:
            return np.bincount(values, weights, len(words)).astype(np.int64)

        # All pairs within each group.
        in_group = np.bincount(group_b, minlength=len(ends))
        most = np.bincount(group_a, minlength=len(ends)) * in_group
        if most.max() > BATCH_WORDS:
            # Long groups repeat few ids, so equal ones are folded first.
            key_a, n_a = np.unique(group_a << 16 | a, return_counts=True)
            key_b, n_b = np.unique(group_b << 16 | b, return_counts=True)
        else:
            key_a, n_a, key_b, n_b = group_a << 16 | a, np.ones(len(a), int), group_b << 16 | b, np.ones(len(b), int)
        in_group = np.bincount(key_b >> 16, minlength=len(ends))
        repeats = in_group[key_a >> 16]
        other = _positions((np.cumsum(in_group) - in_group)[key_a >> 16], repeats)
        codes = np.repeat(key_a & 0xFFFF, repeats) * SECOND_IDS + (key_b[other] & 0xFFFF)
        times = np.repeat(n_a, repeats) * n_b[other]
        word = np.repeat(word_of[key_a >> 16], repeats)
        sizes = np.stack([per_word(word_of[group_a]), per_word(word_of[group_b]), per_word(word_of),
                          per_word(word, times)], axis=1)

        # Tokens in the order in which groups are written, with the mark behind each.
        side = np.concatenate((2 * group_a, 2 * group_b + 1))
        order = np.argsort(side, kind="stable")
        side = side[order]
        mark = np.append(np.where(side[1:] == side[:-1], 0, 2 - (side[1:] & 1)), 2)
        digits = self.numbers[mark, np.concatenate((a, b))[order]]
        used = digits > 0
        return Aligned(sizes, per_word(word), codes, times, per_word(word_of[side >> 1], used.sum(1)), digits[used])


class TextAligner:
    """Alignments of whole texts from those of their words, which are known by a 64-bit hash."""

    def __init__(self, words: WordAligner):
        self.words = words
        rng = np.random.default_rng(64)
        self.letters = rng.integers(1, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
        self.powers = self.inverse = np.zeros(0, np.uint64)
        self._forget()

    def _forget(self) -> None:
        self.hashes, self.rows = np.zeros(0, np.uint64), np.zeros(0, np.int32)
        self.sizes = Growing(np.int32, 4)
        self.pair_starts, self.n_pairs, self.codes, self.times = (Growing(k) for k in (np.int64, np.int32, np.int32, np.int32))
        self.written_starts, self.n_written, self.written = (Growing(k) for k in (np.int64, np.int32, np.uint8))

    def _hash(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """A polynomial hash of each word, from prefix sums over all of the text."""
        if len(self.powers) < len(data):
            self.powers, self.inverse = (np.cumprod(np.append(np.uint64(1), np.full(len(data), base, np.uint64)), dtype=np.uint64)
                                         for base in (HASH_BASE, pow(HASH_BASE, -1, 1 << 64)))
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(self.letters[data] * self.powers[:len(data)], dtype=np.uint64, out=sums[1:])
        mixed = (sums[ends] - sums[starts]) * self.inverse[starts] + (ends - starts).astype(np.uint64)
        return mixed ^ (mixed >> np.uint64(31))

    def _add(self, found: Aligned, skip: int) -> None:
        for starts, lengths, new, targets, values in (
                (self.pair_starts, self.n_pairs, found.n_pairs, (self.codes, self.times), (found.codes, found.times)),
                (self.written_starts, self.n_written, found.n_written, (self.written,), (found.written,))):
            starts.add(np.cumsum(new[skip:]) - new[skip:] + targets[0].size)
            lengths.add(new[skip:])
            for target, value in zip(targets, values, strict=True):
                target.add(value[new[:skip].sum():])
        self.sizes.add(found.sizes[skip:])

    def _learn(self, words: list[bytes]) -> None:
        """Add the words to the table, in order. A word that doesn't start with a blank needs another before it."""
        found = self.words.align([b" a", *words])
        if found is not None:
            self._add(found, 1)
        elif len(words) > 1:
            half = len(words) // 2
            self._learn(words[:half])
            self._learn(words[half:])
        else:
            zero, none = np.zeros(1, np.int64), np.zeros(0, np.int64)
            self._add(Aligned(np.full((1, 4), -1), zero, none, none, zero, none), 0)

    def __call__(self, texts: Iterable[str | None]) -> list[np.ndarray]:
        """Per text its words as rows of the table; none for texts without an alignment."""
        raw = [b" " + t.encode() if t else b"" for t in texts]
        joined = b"".join(raw)
        data, borders = np.frombuffer(joined, np.uint8), np.cumsum([0, *map(len, raw)])
        # A word starts at each text, and at a lone blank or line end between two words.
        space = (data == 32) | ((data >= 9) & (data <= 13)) | ((data >= 28) & (data <= 31))
        start = np.zeros(len(data) + 1, bool)
        start[1:-2] = ((data[1:-1] == 32) | (data[1:-1] == 10)) & ~space[:-2] & ~space[2:]
        start[borders] = True
        starts = np.flatnonzero(start[:-1])
        ends = np.append(starts[1:], len(data)) if len(starts) else starts
        hashes, first, word = np.unique(self._hash(data, starts, ends), return_index=True, return_inverse=True)

        at = np.searchsorted(self.hashes, hashes)
        new = np.ones(len(hashes), bool)
        inside = at < len(self.hashes)
        new[inside] = self.hashes[at[inside]] != hashes[inside]
        if len(self.hashes) and len(self.hashes) + new.sum() > KNOWN_WORDS:
            self._forget()
            at, new = np.zeros(len(hashes), int), np.ones(len(hashes), bool)
        if new.any():
            # Words that end in white space depend on what follows, so they are aligned alone.
            alone = space[ends[first] - 1]
            inner, odd = np.flatnonzero(new & ~alone), np.flatnonzero(new & alone)
            rows = np.arange(self.sizes.size, self.sizes.size + new.sum(), dtype=np.int32)
            order = np.concatenate((inner, odd))
            learned = [joined[s:e] for s, e in zip(starts[first[order]].tolist(), ends[first[order]].tolist(), strict=True)]
            for i in range(0, len(inner), BATCH_WORDS):
                self._learn(learned[i:min(i + BATCH_WORDS, len(inner))])
            for w in learned[len(inner):]:
                self._learn([w])
            merged = np.concatenate((self.hashes, hashes[order]))
            order = np.argsort(merged, kind="stable")
            self.hashes, self.rows = merged[order], np.concatenate((self.rows, rows))[order]
            at = np.searchsorted(self.hashes, hashes)
        rows = self.rows[at][word] if len(hashes) else np.zeros(0, np.int32)
        cuts = np.searchsorted(starts, borders)
        texts_rows = [rows[a:b] for a, b in zip(cuts, cuts[1:], strict=False)]
        bad = self.sizes.rows[rows, 0] < 0
        if bad.any():
            texts_rows = [r if not bad[a:b].any() else r[:0] for r, a, b in zip(texts_rows, cuts, cuts[1:], strict=False)]
        return texts_rows

    def pairs_of(self, rows: np.ndarray) -> np.ndarray:
        """The distinct pairs of a text's words."""
        rows = _distinct(rows)
        return _distinct(self.codes.data[_positions(self.pair_starts.data[rows], self.n_pairs.data[rows])])

    def groups_of(self, rows: np.ndarray) -> bytes:
        """A text's groups as ``a1,a2|b1;a3|b2,b3``."""
        return self.written.data[_positions(self.written_starts.data[rows], self.n_written.data[rows])][:-1].tobytes()


@lru_cache(maxsize=1)
def load_aligner(byte_path: str, piece_path: str) -> TextAligner:
    """One aligner per Python worker, kept between tasks."""
    return TextAligner(WordAligner(byte_path, piece_path))


def _cells(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    mixed = (keys.astype(np.uint64) + np.uint64(level + 1)) * np.uint64(0x9E3779B97F4A7C15)
    mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return ((mixed ^ (mixed >> np.uint64(29))) % np.uint64(size)).astype(np.int64)


class PerfectHash:
    """Gives each of ``n`` distinct keys a number of its own below ``n``.

    Keys are thrown into twice as many cells. Those alone in theirs are done and numbered
    in the order of the cells; the others go on to the next, smaller level.
    """

    def __init__(self, keys: np.ndarray):
        self.levels, done = [], 0
        while len(keys):
            size = 2 * len(keys) + 8
            cells = _cells(keys, len(self.levels), size)
            alone = np.bincount(cells, minlength=size) == 1
            bits = np.packbits(alone, bitorder="little")
            before = (done + np.cumsum(np.bitwise_count(bits), dtype=np.int64) - np.bitwise_count(bits)).astype(np.int32)
            self.levels.append((size, bits, before))
            done += int(alone.sum())
            keys = keys[~alone[cells]]

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        """The keys' numbers. Other keys than those it was made for get any number, or 0."""
        out, left = np.zeros(len(keys), np.int64), np.arange(len(keys))
        for level, (size, bits, before) in enumerate(self.levels):
            cells = _cells(keys[left], level, size)
            byte, bit = bits[cells >> 3], (cells & 7).astype(np.uint8)
            hit = (byte >> bit) & 1 == 1
            lower = np.bitwise_count(byte & ((np.uint8(1) << bit) - np.uint8(1)))
            out[left[hit]] = before[cells[hit] >> 3] + lower[hit]
            left = left[~hit]
        return out


@dataclass
class PairCounts:
    """Document counts of pairs, found by a perfect hash and checked against the stored key."""

    place: PerfectHash
    keys: np.ndarray
    counts: np.ndarray
    is_best: np.ndarray

    def __call__(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Count of each pair, and whether it is the highest of its first id; zero for others."""
        if not len(self.keys):
            return np.zeros(len(codes), np.int64), np.zeros(len(codes), bool)
        at = self.place(codes)
        known = self.keys[at] == codes
        return np.where(known, self.counts[at], 0), known & self.is_best[at]


def count_pairs(texts: DataFrame, byte_path: str, piece_path: str) -> DataFrame:
    """``pair`` and ``n``, the number of documents that hold it, as counted by every task."""

    def fold(held: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
        codes, n = map(np.concatenate, zip(*held, strict=True))
        pair, at = np.unique(codes, return_inverse=True)
        return pair, np.bincount(at, n, len(pair)).astype(np.int64)

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        aligner, held = load_aligner(byte_path, piece_path), [(np.zeros(0, np.int32), np.zeros(0, np.int64))]
        for frame in _slices(frames):
            for words in aligner(frame["text"]):
                codes = aligner.pairs_of(words)
                held.append((codes, np.ones(len(codes), np.int64)))
                if len(held) > 1024 and sum(len(c) for c, _ in held[1:]) > max(HELD_PAIRS, len(held[0][0])):
                    held = [fold(held)]
        pair, n = fold(held)
        for start in range(0, len(pair), ROWS):
            yield pd.DataFrame({"pair": pair[start:start + ROWS], "n": n[start:start + ROWS]})

    return texts.select("text").mapInPandas(count, "pair int, n long")


def _packed(df: DataFrame, column: str, kind: type) -> np.ndarray:
    """A column of a table of known size as one array."""

    def pack(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield pd.DataFrame({"data": [frame[column].to_numpy(kind).tobytes()]})

    return np.frombuffer(b"".join(r["data"] for r in df.select(column).mapInPandas(pack, "data binary").collect()), kind)


def tabulate_counts(partial: DataFrame, pairs: DataFrame) -> PairCounts:
    """Sum the tasks' counts (``partial``) of ``pairs``, the distinct pairs in it.

    Every task adds its rows to a dense vector; pieces of the vectors are summed across tasks.
    """
    keys = _packed(pairs, "pair", np.int32)
    place = PerfectHash(keys)
    stored = np.zeros_like(keys)
    stored[place(keys)] = keys
    shared = partial.sparkSession.sparkContext.broadcast((place, len(keys)))

    def add(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        place, size = shared.value
        total = np.zeros(size, np.int64)
        for frame in frames:
            total += np.bincount(place(frame["pair"].to_numpy()), frame["n"], size).astype(np.int64)
        for at in range(0, size, PIECE):
            if total[at:at + PIECE].any():
                yield pd.DataFrame({"at": [at], "counts": [total[at:at + PIECE].tobytes()]})

    def merge(frame: pd.DataFrame) -> pd.DataFrame:
        total = sum(np.frombuffer(c, np.int64) for c in frame["counts"])
        return pd.DataFrame({"at": frame["at"][:1], "counts": [total.tobytes()]})

    pieces = (partial.mapInPandas(add, "at long, counts binary")
              .groupBy("at").applyInPandas(merge, "at long, counts binary"))
    counts = np.zeros(len(keys), np.int64)
    for row in pieces.collect():
        part = np.frombuffer(row["counts"], np.int64)
        counts[row["at"]:row["at"] + len(part)] = part
    shared.destroy()
    first = stored // SECOND_IDS
    best = np.zeros(int(first.max(initial=0)) + 1, np.int64)
    np.maximum.at(best, first, counts)
    return PairCounts(place, stored, counts, counts == best[first])


def align_documents(docs: DataFrame, byte_path: str, piece_path: str, id_col: str = "doc_id",
                    text_col: str = "text", table_pairs: int = TABLE_PAIRS) -> DataFrame:
    """One row per input row: the id, ``n_a`` and ``n_b`` tokens, ``n_groups``, ``n_links``,
    ``n_best``, ``count_sum`` and ``groups_sha256``.

    Both tokenizers see the text behind a blank. A pair of ids counts the documents that
    hold it linked. ``n_best`` are the links whose count is the highest of their first id,
    and ``count_sum`` adds up the counts of all links. Null and empty texts, and those that
    either vocabulary can't write exactly, have no tokens: zeros and an empty hash. Repeated
    rows count as documents of their own; ids don't matter. An empty table gives no rows.

    Counts are looked up in tables of at most ``table_pairs`` pairs, split by first id; each
    further table takes another pass. How many there can be follows from the vocabularies,
    not from the number of documents.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"),
                       F.lit(0).cast("long").alias("n_best"), F.lit(0).cast("long").alias("count_sum"))
    partial = materialize(count_pairs(rows, byte_path, piece_path), "pair-counts")
    pairs = materialize(partial.select("pair").distinct(), "pairs")
    # One row per first id, so at most as many as that vocabulary has.
    sizes = pairs.groupBy((F.col("pair") / SECOND_IDS).cast("int").alias("first")).count().orderBy("first").collect()
    borders, held = [0], 0
    for r in sizes:
        if held and held + r["count"] > table_pairs:
            borders.append(r["first"])
            held = 0
        held += r["count"]
    borders.append(1 << 16)

    def look_up(counts):
        def each(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            aligner, table = load_aligner(byte_path, piece_path), None
            for frame in _slices(frames):
                texts = aligner(frame["text"])
                # What each known word adds to a document; the aligner may have learned more words, or begun anew.
                if table is not aligner.sizes:
                    table, words = aligner.sizes, Growing(np.int64, 6)
                if words.size < table.size:
                    new = slice(words.size, table.size)
                    pairs = slice(aligner.pair_starts.data[words.size], aligner.codes.size)
                    count, is_best = counts.value(aligner.codes.data[pairs])
                    times, size = aligner.times.data[pairs], table.size - words.size
                    word = np.repeat(np.arange(size), aligner.n_pairs.data[new])
                    sums = np.stack([np.bincount(word, times * w, size) for w in (is_best, count)], 1)
                    words.add(np.concatenate((table.data[new], sums.astype(np.int64)), 1))

                sums = np.array([words.data[rows].sum(0) for rows in texts]).reshape(-1, 6)
                groups = [hashlib.sha256(aligner.groups_of(rows)).hexdigest() if len(rows) else "" for rows in texts]
                out = pd.DataFrame(sums[:, :4], columns=["n_a", "n_b", "n_groups", "n_links"])
                yield out.assign(id=frame["id"].to_numpy(), text=frame["text"].to_numpy(), groups_sha256=groups,
                                 n_best=frame["n_best"].to_numpy() + sums[:, 4],
                                 count_sum=frame["count_sum"].to_numpy() + sums[:, 5])
        return each

    columns = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]
    schema = f"id {kind}, text string, {', '.join(f'{c} long' for c in columns)}, groups_sha256 string"
    for number, (low, high) in enumerate(zip(borders, borders[1:], strict=False)):
        inside = F.col("pair").between(low * SECOND_IDS, high * SECOND_IDS - 1)
        counts = docs.sparkSession.sparkContext.broadcast(tabulate_counts(partial.where(inside), pairs.where(inside)))
        if number:
            rows = materialize(rows, "aligned")
        rows = rows.select("id", "text", "n_best", "count_sum").mapInPandas(look_up(counts), schema)
    return rows.select(F.col("id").alias(id_col), *columns, "groups_sha256")


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's tokens by a byte-level and a SentencePiece vocabulary, aligned."""
    vocabularies = os.environ["TOKENIZER_DIR"]
    return align_documents(read_table(spark, folder, "documents"), os.path.join(vocabularies, "byte_bpe_50k.json"),
                           os.path.join(vocabularies, "piece_bpe_32k.model"))
