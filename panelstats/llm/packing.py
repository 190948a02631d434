"""Pack tokenised documents into training sequences by best-fit decreasing.

Each task packs the documents of its own input split, so nothing crosses a shuffle and
all pieces of a sequence lie in one output partition. Pieces are placed longest first
into the open sequence with the least room that still fits; a segment tree over the
remaining capacities finds it in logarithmic time. Sequences stay open from one buffer
of pieces to the next, so only the last few of a split have room left.
"""

from __future__ import annotations

import os
import string
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelstats.sources.tables import read_table

CAPACITY = 2048
END_ID = 0
# Pieces that a task holds and sorts at once.
BUFFER_PIECES = 16384
CACHED_WORDS = 1_000_000
SPECIAL = b"<|"
BORDER = "<|endoftext|>"
# Ends every vocabulary entry that can end a word.
WORD_END = "</w>"
PUNCTUATION = string.punctuation.encode()


class OpenSequences:
    """Open sequences by remaining capacity, with a segment tree over the capacities."""

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.leaves = 1 << capacity.bit_length()
        self.filled = [0] * (2 * self.leaves)
        self.open: list[list[int]] = [[] for _ in range(capacity + 1)]
        self.made = 0

    def _change(self, room: int, by: int) -> None:
        node = self.leaves + room
        while node:
            self.filled[node] += by
            node >>= 1

    def tightest(self, length: int) -> int | None:
        """The least remaining capacity of an open sequence that is at least ``length``."""
        node = self.leaves + length
        if self.filled[node]:
            return length
        while node > 1:
            if not node & 1 and self.filled[node + 1]:
                node += 1
                while node < self.leaves:
                    node *= 2
                    if not self.filled[node]:
                        node += 1
                return node - self.leaves
            node >>= 1
        return None

    def place(self, length: int) -> tuple[int, int]:
        """Sequence number and offset of a piece of ``length`` tokens."""
        room = self.tightest(length)
        if room is None:
            room, number = self.capacity, self.made
            self.made += 1
        else:
            number = self.open[room].pop()
            self._change(room, -1)
        if room > length:
            self.open[room - length].append(number)
            self._change(room - length, 1)
        return number, self.capacity - room


class WordTokenizer:
    """Token ids of whole texts as little-endian unsigned 32-bit bytes.

    The vocabulary ignores case and white space and never joins across it, nor a run of
    letters with the punctuation behind it. So a text's ids are those of its words one
    after the other, and repeated words are looked up. New runs of letters are encoded
    together, parted by spaces: each ends with the one token of it that can end a word.
    Other new words are parted by a special token that none of them holds.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.border = self.tokenizer.token_to_id(BORDER)
        vocabulary = self.tokenizer.get_vocab()
        self.is_end = np.zeros(max(vocabulary.values()) + 1, bool)
        self.is_end[[i for token, i in vocabulary.items() if token.endswith(WORD_END)]] = True
        self.known: dict[bytes, bytes] = {}

    def _encode(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(made.ids, "<u4") for made in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn_letters(self, runs: list[bytes]) -> list[bytes]:
        """Learn runs of letters; returns those that the vocabulary sees as more than one run."""
        groups = [runs[i:i + 256] for i in range(0, len(runs), 256)]
        odd = []
        for group, ids in zip(groups, self._encode([b" ".join(g).decode() for g in groups]), strict=True):
            ends = (4 * (np.flatnonzero(self.is_end[ids]) + 1)).tolist()
            if len(ends) != len(group):
                odd += group
                continue
            data = ids.tobytes()
            self.known.update(zip(group, (data[a:b] for a, b in zip([0, *ends], ends, strict=False)), strict=True))
        return odd

    def _learn_others(self, words: list[bytes]) -> None:
        plain = [w for w in words if SPECIAL not in w]
        groups = [plain[i:i + 256] for i in range(0, len(plain), 256)]
        for group, ids in zip(groups, self._encode([BORDER.join(w.decode() for w in g) for g in groups]), strict=True):
            ends = np.append(np.flatnonzero(ids == self.border), len(ids)).tolist()
            data, start = ids.tobytes(), 0
            for word, end in zip(group, ends, strict=True):
                self.known[word] = data[4 * start:4 * end]
                start = end + 1
        for word in words:
            if SPECIAL in word:
                self.known[word] = self._encode([word.decode()])[0].tobytes()

    def _learn(self, words: set[bytes]) -> None:
        letters, others, parted = set(), set(), []
        for word in words:
            run = word.rstrip(PUNCTUATION)
            if not run.decode().lower().isalpha():
                others.add(word)
                continue
            letters.add(run)
            if len(run) < len(word):
                parted.append((word, run, word[len(run):]))
                others.add(word[len(run):])
        others.update(self._learn_letters(list(letters.difference(self.known))))
        self._learn_others(list(others.difference(self.known)))
        for word, run, marks in parted:
            self.known[word] = self.known[run] + self.known[marks]

    def __call__(self, text: str) -> bytes:
        data = text.encode()
        # Special tokens are written in lower case only, so texts that hold one keep their case.
        words = (data if SPECIAL in data else data.lower()).split()
        new = set(words).difference(self.known)
        if len(self.known) + len(new) > CACHED_WORDS:
            self.known, new = {}, set(words)
        if new:
            self._learn(new)
        return b"".join(map(self.known.__getitem__, words))


@lru_cache(maxsize=1)
def load_tokenizer(path: str) -> WordTokenizer:
    """One tokenizer per Python worker, kept between tasks."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return WordTokenizer(path)


def pack_documents(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text",
                   capacity: int = CAPACITY, end_id: int = END_ID, keep_words: bool = True) -> DataFrame:
    """One row per piece: the id, ``piece``, ``start``, ``length``, ``ids``, ``sequence_id``, ``offset``.

    A document is its tokens followed by ``end_id``; only documents longer than
    ``capacity`` are cut. ``ids`` holds the piece's token ids as little-endian unsigned
    32-bit numbers. Null and empty texts are the end token alone; repeated rows and null
    ids are packed like any other. An empty table gives no rows. ``keep_words`` lets Python
    workers remember words for later tasks, which is faster but holds up to 200 MB each.
    """
    id_type = docs.schema[id_col].dataType.simpleString()
    end = np.array([end_id], "<u4").tobytes()

    def pack(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer, bins = load_tokenizer(tokenizer_path), OpenSequences(capacity)
        first = TaskContext.get().partitionId() << 40
        held: list[tuple] = []

        def placed() -> pd.DataFrame:
            held.sort(key=lambda p: -p[3])
            at = [bins.place(p[3]) for p in held]
            out = pd.DataFrame(held, columns=["_id", "piece", "start", "length", "ids"])
            out["sequence_id"] = [first + n for n, _ in at]
            out["offset"] = [o for _, o in at]
            held.clear()
            return out

        for frame in frames:
            for key, text in zip(frame["_id"], frame["_text"], strict=True):
                ids = tokenizer(text) + end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at:at + 4 * capacity]
                    held.append((key, piece, at // 4, len(part) // 4, part))
                    if len(held) >= BUFFER_PIECES:
                        yield placed()
        if held:
            yield placed()
        if not keep_words:
            tokenizer.known.clear()

    rows = docs.select(docs[id_col].alias("_id"), F.coalesce(docs[text_col], F.lit("")).alias("_text"))
    return rows.mapInPandas(pack, f"_id {id_type}, piece int, start long, length long, ids binary, "
                                  "sequence_id long, offset long").withColumnRenamed("_id", id_col)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as pieces of 2,048-token sequences, with a checksum of each piece's ids."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    packed = pack_documents(read_table(spark, folder, "documents"), path)
    return packed.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "sequence_id", "offset")
