"""Aligned tokens against whole texts encoded and compared pair by pair."""

from __future__ import annotations

import hashlib
import os
from bisect import bisect_left
from collections import Counter, defaultdict

import numpy as np
import pytest

from panelstats.llm.token_alignment import PerfectHash, _byte_characters, align_documents, aligned_tokens

# Made-up texts with blanks, line ends, marks and symbols that the vocabularies treat differently.
TEXTS = ["the red stone", "the red  stone\n\nlies\there ", None, "", " ", "\n", "  two", "a▁b is written otherwise",
         "it's <s>odd</s> <|endoftext|> text", "Été über 😀 naïve 東京都  x y", "\x00 nul \x1cfs\x1d gs", "word\nword\n word\r\nend",
         "the red stone", "x" * 3000, "aaaa " * 50, "3.14159, (e.g.) $$$ %%%!", "don't 'sa we'll\n'll", "ﬁne ½ ́e"]


def expected(texts):
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    folder, to_byte = os.environ["TOKENIZER_DIR"], _byte_characters()
    first = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    first.encode_special_tokens = True
    second = SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    links, groups = [], []
    for text in texts:
        links.append(Counter())
        groups.append([])
        if not text:
            continue
        a = first.encode(" " + text, add_special_tokens=False)
        sides = [[(i, bytes(to_byte[c] for c in t)) for i, t in zip(a.ids, a.tokens)],
                 [(i, bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode())
                  for i in second.encode(text) for p in [second.id_to_piece(i)]]]
        if any(b"".join(b for _, b in side) != (" " + text).encode() for side in sides):
            continue
        ends = [set(np.cumsum([len(b) for _, b in side]).tolist()) for side in sides]
        common = sorted(ends[0] & ends[1])
        found = defaultdict(lambda: ([], []))
        for k, side in enumerate(sides):
            at = 0
            for i, b in side:
                at += len(b)
                found[common[bisect_left(common, at)]][k].append(i)
        groups[-1] = [found[e] for e in sorted(found)]
        links[-1].update((x, y) for xs, ys in groups[-1] for x in xs for y in ys)
    counts = Counter(pair for doc in links for pair in doc)
    best = defaultdict(int)
    for (x, _), n in counts.items():
        best[x] = max(best[x], n)
    out = []
    for doc, parts in zip(links, groups):
        written = ";".join(",".join(map(str, xs)) + "|" + ",".join(map(str, ys)) for xs, ys in parts)
        out.append((sum(len(xs) for xs, _ in parts), sum(len(ys) for _, ys in parts), len(parts), doc.total(),
                    sum(n for p, n in doc.items() if counts[p] == best[p[0]]), sum(n * counts[p] for p, n in doc.items()),
                    hashlib.sha256(written.encode()).hexdigest() if parts else ""))
    return out


@pytest.mark.parametrize("table_pairs", [1 << 20, 250])
def test_alignment_of_odd_texts(spark, table_pairs):
    folder = os.environ["TOKENIZER_DIR"]
    docs = spark.createDataFrame([(i // 2 * 2, t, "x") for i, t in enumerate(TEXTS)], "n_a long, body string, text string")
    got = align_documents(docs, f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model", "n_a", "body", table_pairs)
    want = [(i // 2 * 2, *row) for i, row in enumerate(expected(TEXTS))]
    assert sorted(tuple(r) for r in got.collect()) == sorted(want)
    assert align_documents(docs.limit(0), f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model", "n_a", "body").count() == 0


def test_documents_of_a_table_folder(spark, data_dir):
    docs = spark.read.parquet(str(data_dir / "sf0.001" / "documents.parquet")).select("doc_id", "text").collect()
    got = aligned_tokens(spark, str(data_dir / "sf0.001"))
    assert got.columns == ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    want = {d.doc_id: row for d, row in zip(docs, expected([d.text for d in docs]))}
    assert {r.doc_id: tuple(r)[1:] for r in got.collect()} == want


def test_perfect_hash_is_minimal():
    keys = np.random.default_rng(1).choice(1 << 30, 50_000, replace=False).astype(np.int32)
    assert np.array_equal(np.sort(PerfectHash(keys)(keys)), np.arange(len(keys)))
    assert len(PerfectHash(keys[:0])(keys)) == len(keys)
