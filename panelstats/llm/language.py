"""Language identification by nearest centroid.

Texts become normalised TF-IDF vectors of hashed character n-grams. Every language has
several centroids, found by spherical k-means over a bounded sample of labelled texts,
so that noisy or unusual styles get one of their own. A text takes the language of the
centroid with the largest cosine, and is rejected if even that one is far away for a
text of its length, compared with the labelled texts around that centroid.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelstats.sources.tables import read_table

FEATURES = 4096
# Rows of the sample the centroids are fitted on: per language, and in all.
SAMPLE_PER_LANGUAGE = 400
SAMPLE_ROWS = 6000
CENTROIDS = 4
# A text with a smaller share of the cosine usual at its nearest centroid is in none of the learned languages.
LEAST_SHARE = 0.4
# Numbers of n-grams for which the usual cosine is measured, and texts that takes at a centroid.
LENGTHS = 4 ** np.arange(2, 8)
LEAST_TEXTS = 5
# Texts of the sample whose vectors are in memory at once.
BLOCK = 128
SLICE = 1 << 20
UNKNOWN = "und"


@dataclass
class LanguageModel:
    languages: list[str]
    idf: np.ndarray
    centroids: np.ndarray
    owner: np.ndarray
    usual: np.ndarray


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """Every letter's own code point, zero for all other characters."""
    return np.fromiter((c if chr(c).isalpha() else 0 for c in range(0x110000)), np.uint32, 0x110000)


def ngram_counts(text: str) -> np.ndarray:
    """Counts of the text's hashed letter n-grams, one to three long, with word ends.

    Long texts are read in slices, so the memory taken doesn't grow with the text.
    """
    counts = np.zeros(FEATURES)
    for at in range(0, len(text), SLICE):
        raw = text[at:at + SLICE].lower().encode("utf-32-le", "surrogatepass")
        codes = np.concatenate(([0], _letters()[np.frombuffer(raw, np.uint32)], [0])).astype(np.uint32)
        codes = codes[np.append(True, (codes[1:] != 0) | (codes[:-1] != 0))]
        if len(codes) < 3:
            continue
        one = codes * np.uint32(2654435761)
        two = (one[:-1] ^ codes[1:]) * np.uint32(2246822519)
        three = (two[:-1] ^ codes[2:]) * np.uint32(3266489917)
        for grams in (one[codes != 0], two, three):
            counts += np.bincount(grams >> np.uint32(20), minlength=FEATURES)
    return counts


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=-1, keepdims=True), 1e-12)


def _blocks(rows: np.ndarray) -> list[np.ndarray]:
    return np.split(rows, range(BLOCK, len(rows), BLOCK))


def _cluster(rows: np.ndarray, k: int, rounds: int = 12) -> np.ndarray:
    """Spherical k-means from starting points that lie far apart."""
    centres = [_unit(rows.mean(0))]
    while len(centres) < min(k, len(rows)):
        centres.append(rows[np.argmin((rows @ np.array(centres).T).max(1))])
    centres = np.array(centres)
    for _ in range(rounds):
        nearest = (rows @ centres.T).argmax(1)
        centres = np.array([_unit(rows[nearest == i].mean(0)) if (nearest == i).any() else c
                            for i, c in enumerate(centres)])
    return centres


def usual_cosines(grams: np.ndarray, idf: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Median cosine of the texts around each centroid when cut to each of ``LENGTHS``.

    Short texts are made from long ones by drawing from their n-grams. Centroids with few
    texts take the median over all, and lengths that no text has that of the next shorter.
    """
    rng = np.random.default_rng(6)
    totals = grams.sum(1, dtype=float)
    nearest = np.concatenate([(_unit(np.log1p(grams[b]) * idf) @ centroids.T).argmax(1) for b in _blocks(np.arange(len(grams)))])
    usual = np.zeros((len(centroids), len(LENGTHS)))
    for i, length in enumerate(LENGTHS):
        enough = np.flatnonzero(totals >= length)
        if not len(enough):
            usual[:, i] = usual[:, i - 1] if i else 0
            continue
        parts = []
        for b in _blocks(enough):
            drawn = rng.binomial(grams[b].astype(np.int64), (length / totals[b])[:, None])
            parts.append((_unit(np.log1p(drawn) * idf) * centroids[nearest[b]]).sum(1))
        cosines = np.concatenate(parts)
        for c in range(len(centroids)):
            own = cosines[nearest[enough] == c]
            usual[c, i] = np.median(own if len(own) >= LEAST_TEXTS else cosines)
    return usual


def fit_languages(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang",
                  per_language: int = SAMPLE_PER_LANGUAGE, most_rows: int = SAMPLE_ROWS) -> LanguageModel:
    """Fit centroids on at most ``per_language`` distinct texts of each language.

    The sample takes the texts with the smallest hashes, so it is the same in every run
    and copies of one text can't fill it; ``most_rows`` bounds it over all languages.
    Rows without text or language are left out. Without any labelled row the model
    knows no language.
    """
    rows = labelled.select(labelled[lang_col].cast("string").alias("lang"), labelled[text_col].alias("text"))
    rows = rows.where("lang is not null and text is not null").withColumn("hash", F.xxhash64("text"))
    order = Window.partitionBy("lang").orderBy("hash")
    chosen = (rows.select("lang", "hash").distinct().withColumn("rank", F.row_number().over(order))
              .where(F.col("rank") <= per_language).orderBy("rank", "lang").limit(most_rows))

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for f in frames:
            yield pd.DataFrame({"lang": f["lang"], "hash": f["hash"],
                                "grams": [ngram_counts(t).astype(np.float32).tobytes() for t in f["text"]]})

    # The sample has most_rows rows at most, so it can be broadcast and collected.
    sample = (rows.join(F.broadcast(chosen), ["lang", "hash"]).dropDuplicates(["lang", "hash"])
              .select("lang", "hash", "text").mapInPandas(count, "lang string, hash long, grams binary")
              .toArrow().to_pandas().sort_values(["lang", "hash"]))
    grams = np.frombuffer(b"".join(sample["grams"]), np.float32).reshape(-1, FEATURES)
    known = grams.any(axis=1)
    grams, langs = grams[known], sample["lang"].to_numpy()[known]
    idf = np.log((1 + len(grams)) / (1 + (grams > 0).sum(0))) + 1
    languages = sorted(set(langs))
    centres = [_cluster(_unit(np.log1p(grams[langs == name]) * idf), CENTROIDS) for name in languages]
    centroids = np.concatenate(centres) if centres else np.zeros((0, FEATURES))
    return LanguageModel(languages, idf, centroids, np.repeat(np.arange(len(languages)), [len(c) for c in centres]),
                         usual_cosines(grams, idf, centroids) if centres else np.zeros((0, len(LENGTHS))))


def detect_language(text: Column, model: LanguageModel, least_share: float = LEAST_SHARE) -> Column:
    """A struct of ``lang``, ``score`` and ``rejected`` for whole texts.

    ``score`` is the cosine with the nearest centroid, from 0 to 1. Texts that are null
    or have no letter are ``und`` with score 0 and rejected; texts with less than
    ``least_share`` of the cosine usual for their length keep their best guess and are rejected.
    """

    @F.pandas_udf("lang string, score double, rejected boolean")
    def nearest(texts: pd.Series) -> pd.DataFrame:
        out = []
        for t in texts:
            grams = ngram_counts(t) if t else np.zeros(FEATURES)
            if not grams.any() or not model.languages:
                out.append((UNKNOWN, 0.0, True))
                continue
            cosines = model.centroids @ _unit(np.log1p(grams) * model.idf)
            best = int(cosines.argmax())
            score = float(min(1.0, max(0.0, cosines[best])))
            usual = np.interp(np.log(grams.sum()), np.log(LENGTHS), model.usual[best])
            out.append((model.languages[model.owner[best]], score, bool(score < least_share * usual)))
        return pd.DataFrame(out, columns=["lang", "score", "rejected"])

    return nearest(text)


def held_out(doc_id: Column) -> Column:
    """A fixed third of the documents that is never learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def keep_known_languages(docs: DataFrame) -> DataFrame:
    """The input's rows whose text is in one of the labelled languages."""
    model = fit_languages(docs)
    return (docs.withColumn("_found", detect_language(docs["text"], model))
            .where("not _found.rejected").select(*docs.columns))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from those that aren't held out."""
    docs = read_table(spark, folder, "documents")
    model = fit_languages(docs.where(~held_out(docs["doc_id"])))
    found = docs.select("doc_id", held_out(docs["doc_id"]).alias("held_out"),
                        detect_language(docs["text"], model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.rejected")
