"""Score documents with a bigram language model by stupid backoff.

The model is the corpus itself: the bigrams of all documents meet in groups by hash,
where each is counted and scored at once, and the scores are summed per document. A
document's own bigrams are taken off the counts, so a text is never likely just because
it is in the corpus. Words and bigrams are known by 64-bit hashes, so every word counts,
however rare.

Bigrams cross one shuffle, packed by the batch of texts that they come from. Every task
knows the counts of the most common words; those of all others are joined to the scores.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelstats.session import materialize, small_batches
from panelstats.sources.tables import read_table

BACKOFF = 0.4
# Stands for the start of a text among the word hashes.
START = 0
# Most words whose counts every task holds.
COMMON = 1 << 19
# Running words whose bigrams are counted in one group.
GROUP_WORDS = 1 << 21


def text_words(text: str) -> np.ndarray:
    """The start entry and the hashes of the text's words, in order."""
    words = np.array([b"", *text.lower().encode().split()], object)
    hashes = pd.util.hash_array(words, categorize=False)
    hashes[0] = START
    return hashes


def pair_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """One hash for every pair of words."""
    mixed = (first ^ (first >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) + second
    mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0x94D049BB133111EB)
    return mixed ^ (mixed >> np.uint64(31))


def count_words(texts: DataFrame) -> DataFrame:
    """``word`` and ``count`` over all texts; the start entry counts the texts."""

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            if len(frame):
                word, n = np.unique(np.concatenate([text_words(t) for t in frame["text"]]), return_counts=True)
                yield pd.DataFrame({"word": word.view(np.int64), "n": n})

    return texts.select("text").mapInPandas(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("count"))


def common_words(words: DataFrame, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and counts of the start entry and at most ``most`` words, the most common first.

    Words that are equally common are all among them or none is.
    """
    sizes = words.groupBy("count").agg(F.count("*").alias("n")).orderBy(F.desc("count")).limit(most).toArrow()
    held = np.cumsum(sizes["n"].to_numpy()) <= most
    least = sizes["count"].to_numpy()[held].min(initial=np.iinfo(np.int64).max)
    found = words.where((F.col("count") >= int(least)) | (F.col("word") == START)).toArrow()
    word, count = found["word"].to_numpy().view(np.uint64), found["count"].to_numpy()
    order = np.lexsort((word, -count))
    return word[order], count[order]


def _pack(*columns: np.ndarray) -> bytes:
    # Equal places of all numbers lie together, so the many zeros of small ones take no room.
    planes = np.stack([c.astype(np.uint64) for c in columns]).view(np.uint8).reshape(len(columns), -1, 8).transpose(0, 2, 1)
    return pa.compress(planes.tobytes(), "zstd", asbytes=True)


def _unpack(data: bytes, size: int, columns: int) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(data, 8 * size * columns, "zstd"), np.uint8).reshape(columns, 8, size)
    return np.ascontiguousarray(planes.transpose(0, 2, 1)).view(np.uint64)[:, :, 0]


def _lists(parts: list[np.ndarray], kind: pa.DataType) -> pa.Array:
    ends = np.cumsum([0, *map(len, parts)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(parts), kind))


def score_bigrams(texts: DataFrame, kind: str, words: DataFrame, total: int) -> DataFrame:
    """Scores of the bigrams of each batch of texts, one row per batch and group of bigrams.

    ``at`` holds places in the batch and ``score`` what to add there. Rows with a ``word``
    are still to be multiplied by the logarithm of its count. One row of each batch has the
    ``ids`` of its texts and their ``lengths`` in words.
    """
    word, count = common_words(words, COMMON)
    by_hash = np.argsort(word)
    common = texts.sparkSession.sparkContext.broadcast((word[by_hash], by_hash.astype(np.uint64), np.log(count)))
    groups = -(-total // GROUP_WORDS)
    borders = np.array([k * (2**64 // groups) for k in range(1, groups)], np.uint64)

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, places, _ = common.value
        for turn, batch in enumerate(batches):
            if not batch.num_rows:
                continue
            found = [text_words(t) for t in batch["text"].to_pylist()]
            sizes = np.array([len(w) for w in found])
            run, text = np.concatenate(found), np.arange(len(sizes)).repeat(sizes)
            # Common words are known by their place, which packs better than a hash.
            near = np.minimum(np.searchsorted(hashes, run), len(hashes) - 1)
            run = np.where(hashes[near] == run, places[near], run)
            inside = text[1:] == text[:-1]
            first, second, text = run[:-1][inside], run[1:][inside], text[1:][inside]
            gram = pair_hashes(first, second)
            order = np.argsort(gram, kind="stable")
            gram, text = gram[order], text[order]
            new = np.flatnonzero(np.diff(gram, prepend=~gram[:1]).astype(bool) | (np.diff(text, prepend=-1) != 0))
            n, order = np.diff(new, append=len(gram)), order[new]
            columns = first[order], second[order], text[new], n
            ends = [0, *np.searchsorted(gram[new], borders), len(new)]
            rows = [(g, a, b) for g, (a, b) in enumerate(zip(ends, ends[1:], strict=False)) if b > a or not g]
            yield pa.RecordBatch.from_arrays([
                pa.array([g for g, _, _ in rows], pa.int32()),
                pa.array([(TaskContext.get().partitionId() << 32) + turn] * len(rows), pa.int64()),
                pa.ListArray.from_arrays(pa.array([0, *[batch.num_rows] * len(rows)], pa.int32()), batch["id"]),
                _lists([sizes - 1, *[sizes[:0]] * (len(rows) - 1)], pa.int64()),
                pa.array([b - a for _, a, b in rows], pa.int32()),
                pa.array([_pack(*[c[a:b] for c in columns]) for _, a, b in rows], pa.binary()),
            ], ["group", "batch", "ids", "lengths", "size", "packed"])

    def score(table: pa.Table) -> pa.Table:
        logs, sizes = common.value[2], table["size"].to_pylist()
        first, second, text, n = np.concatenate(
            [_unpack(data.as_py(), size, 4) for data, size in zip(table["packed"], sizes, strict=True)], axis=1)
        text, n = text.astype(np.int32), n.astype(np.int64)
        _, gram = np.unique(pair_hashes(first, second), return_inverse=True)
        others = np.bincount(gram, n)[gram] - n
        # A bigram of one text only always backs off, any other never does, so each needs one word's count.
        shared = np.bincount(gram)[gram] > 1
        word, times = np.where(shared, first, second), np.where(shared, -n, n)
        known = word < len(logs)
        value = n * np.log(np.where(shared, others, BACKOFF / total)) + times * np.where(known, logs[np.where(known, word, 0)], 0.0)
        at, sums, ends = [], [], np.cumsum([0, *sizes])
        for a, b in zip(ends, ends[1:], strict=False):
            held, place = np.unique(text[a:b], return_inverse=True)
            at.append(held)
            sums.append(np.bincount(place, value[a:b]))
        done = table.select(["batch", "ids", "lengths"])
        done = done.append_column("at", _lists(at, pa.int32())).append_column("score", _lists(sums, pa.float64()))
        done = done.append_column("word", pa.nulls(len(done), pa.int64()))
        rare = np.flatnonzero(~known)
        each = pa.array(np.arange(len(rare) + 1, dtype=np.int32))
        return pa.concat_tables([done, pa.table([
            pa.array(table["batch"].to_numpy().repeat(sizes)[rare]),
            pa.nulls(len(rare), done["ids"].type), pa.nulls(len(rare), done["lengths"].type),
            pa.ListArray.from_arrays(each, pa.array(text[rare])),
            pa.ListArray.from_arrays(each, pa.array(times[rare].astype(float))),
            pa.array(word[rare].view(np.int64)),
        ], schema=done.schema)])

    packed = texts.mapInArrow(split, f"group int, batch long, ids array<{kind}>, lengths array<long>, size int, packed binary")
    return packed.groupBy("group").applyInArrow(
        score, f"batch long, ids array<{kind}>, lengths array<long>, at array<int>, score array<double>, word long")


def score_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per id: ``n_words``, ``log_prob`` over the text and ``mean_log_prob`` per word.

    A bigram that other documents have scores its count over that of its first word; any
    other scores 0.4 times the share of its second word. Null and empty texts have no
    words, log probability 0 and a null mean. Rows that repeat an id, or have none, are
    scored as one document. An empty table gives no rows.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    texts = docs.select(docs[id_col].alias("id"), F.coalesce(docs[text_col], F.lit("")).alias("text"))

    def add(table: pa.Table) -> pa.Table:
        ids, lengths, at, score = (table[c].combine_chunks().flatten() for c in ("ids", "lengths", "at", "score"))
        return pa.table({"id": ids, "n": lengths, "score": np.bincount(at, score, len(ids)).astype(float)})

    with small_batches(docs.sparkSession):
        words = materialize(count_words(texts), "word-counts")
        total = words.where(F.col("word") != START).agg(F.sum("count")).first()[0] or 1
        parts = materialize(score_bigrams(texts, kind, words, total), "bigram-scores")
        rare = parts.where("word is not null").join(words, "word").withColumn(
            "score", F.transform("score", lambda times: times * F.log("count")))
        columns = ["batch", "ids", "lengths", "at", "score"]
        scores = (parts.where("word is null").select(columns).union(rare.select(columns))
                  .groupBy("batch").applyInArrow(add, f"id {kind}, n long, score double"))
    return (scores.groupBy("id").agg(F.sum("n").alias("n_words"), F.sum("score").alias("log_prob"))
            .select(F.col("id").alias(id_col), "n_words", "log_prob",
                    F.try_divide("log_prob", "n_words").alias("mean_log_prob")))


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely every document is under the bigrams of all others."""
    return score_documents(read_table(spark, folder, "documents"))
