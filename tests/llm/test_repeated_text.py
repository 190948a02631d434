"""Repeated passages against all 200-byte windows of made-up texts, and the suffix sort against Python's."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest

from panelstats.llm.repeated_text import remove_repeated_text, repeated_passages, sort_suffixes


def expected(texts):
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i:i + 200] for d in data for i in range(len(d) - 199))
    out = []
    for d in data:
        gone = np.zeros(len(d), bool)
        for i in range(len(d) - 199):
            if seen[d[i:i + 200]] > 1:
                gone[i:i + 200] = True
        kept = bytes(b for b, g in zip(d, gone) if not g)
        out.append((len(d), int(gone.sum()), int(np.diff(np.append(0, gone.astype(int))).clip(0).sum()), kept))
    return out


@pytest.fixture(scope="module")
def texts():
    """Made-up texts that share passages of many lengths, at edges and inside, with different neighbours."""
    rng = random.Random(11)

    def words(n):
        return "".join(rng.choice("abcdefgh é") for _ in range(n))

    passages = [words(n) for n in (150, 199, 200, 201, 230, 320, 700)]
    made = []
    for _ in range(120):
        parts = [words(rng.randint(0, 300))]
        for _ in range(rng.randint(0, 3)):
            p = rng.choice(passages)
            cut = rng.choice([0, 0, rng.randint(0, 60)])
            parts += [p[cut:len(p) - rng.choice([0, rng.randint(0, 60)])], words(rng.choice([0, 3, 250]))]
        made.append("".join(parts))
    made += [passages[-1]] * 5 + [passages[2], passages[1] * 2, "x" * 199, "x" * 200, "x" * 500, "y" * 200, "ab" * 150,
             None, None, "", "short", "short", passages[4] + passages[4], words(3000)]
    return made


@pytest.mark.parametrize(("group_runs", "slice_bytes"), [(50_000, 1 << 21), (3, 1 << 21), (50_000, 500)])
def test_every_repeated_byte_goes(spark, texts, group_runs, slice_bytes):
    docs = spark.createDataFrame([(i // 3, t, "x") for i, t in enumerate(texts)], "n_bytes long, body string, text string").repartition(5)
    got = remove_repeated_text(docs.withColumnRenamed("n_bytes", "key"), "key", "body", group_runs, slice_bytes)
    want = sorted((i // 3, *row) for i, row in enumerate(expected(texts)))
    assert sorted((r[0], r[1], r[2], r[3], bytes(r[4])) for r in got.collect()) == want
    assert any(0 < removed < n for _, n, removed, *_ in want)


def test_tables_without_repeats(spark):
    docs = spark.createDataFrame([(1, "abc"), (2, None)], "doc_id long, text string")
    assert sorted(tuple(r)[:4] for r in remove_repeated_text(docs).collect()) == [(1, 3, 0, 0), (2, 0, 0, 0)]
    assert remove_repeated_text(docs.limit(0)).count() == 0


def test_suffixes_are_sorted_within_groups():
    rng = np.random.default_rng(3)
    data = rng.integers(97, 99, 3000).astype(np.uint8)
    start = rng.integers(0, 2900, 400)
    length, group = rng.integers(0, 100, 400), np.sort(rng.integers(0, 9, 400))
    group = np.unique(group, return_inverse=True)[1]
    order, shared = sort_suffixes(data, start, length, group)
    suffix = [data[s:s + n].tobytes() for s, n in zip(start, length)]
    assert [(group[i], suffix[i]) for i in order] == sorted(zip(group.tolist(), suffix))
    for i in range(1, 400):
        a, b = order[i - 1], order[i]
        assert shared[i] == (len(os.path.commonprefix([suffix[a], suffix[b]])) if group[a] == group[b] else -1)


def test_documents_of_a_table_folder(spark, data_dir):
    docs = spark.read.parquet(str(data_dir / "sf0.001" / "documents.parquet")).select("doc_id", "text").collect()
    got = repeated_passages(spark, str(data_dir / "sf0.001"))
    assert got.columns == ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"]
    want = {d.doc_id: (*row[:3], hashlib.sha256(row[3]).hexdigest()) for d, row in zip(docs, expected([d.text for d in docs]))}
    assert {r.doc_id: tuple(r)[1:] for r in got.collect()} == want
