"""Page extraction on small made-up pages, and vector search against brute force."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from panelstats.llm.vector_search import nearest_vectors
from panelstats.llm.web_text import extract_main_text, main_text

LONG = "This made-up paragraph is long enough to be told from a menu by its length alone."


@pytest.mark.parametrize(("page", "text"), [
    ("", ""),
    ("<p>Short.", "Short."),
    (f"<nav><a>Home</a></nav><article><h1>T &amp; U</h1><p>a\n <b>b</b><p>{LONG}<div class='ad'>Buy</div><p>End.</article>"
     "<footer>&copy; x</footer>", f"T & U\na b\n{LONG}\nEnd."),
    (f"<div><a>Home</a> <a>News</a></div><div id=content><p>{LONG}</p><p>{LONG}</p></div></div>"
     f"<div class=\"comments\"><p>{LONG}</p></div>", f"{LONG}\n{LONG}"),
    ('<script>var t="</p><p>no";</script><style>p{}</style><!-- <p>no</p> --><p>yes &#233;&lt;</p>', "yes é<"),
    (f"<article><p>{LONG}</p><section class='reader-comments'><p>No</p></section><form><p>No</p></form></article>", LONG),
    (f"<main class='content with-sidebar'><p>{LONG}</p><div class='sidebar'><p>No</p></div></main>", LONG),
    (f"<div><a>Home</a></div><div><div><div><h1>Short</h1></div></div><div><p>{LONG}</p><p>{LONG}</p></div></div>", f"Short\n{LONG}\n{LONG}"),
    (f"<article class='post comments-open'><p>{LONG}</p></article>", LONG),
    (f"<div class='layout with-sidebar'><div><p>{LONG}</p><p>{LONG}</p></div><div class='left-sidebar'><p>{LONG}</p></div></div>",
     f"{LONG}\n{LONG}"),
    (f"<div><p>{LONG}</p><p>{LONG}</p><p>{LONG}</p></div><article><a>Next</a><p>Teaser.</p></article><article><p>More.</p></article>",
     f"{LONG}\n{LONG}\n{LONG}"),
])
def test_main_text(page, text):
    assert main_text(page) == text


def test_null_pages(spark):
    df = spark.createDataFrame([(1, None), (2, "<p>x")], "id int, html string")
    assert [r["t"] for r in df.select(extract_main_text(df["html"]).alias("t")).collect()] == ["", "x"]


def test_nearest_vectors(spark):
    rng = np.random.default_rng(2)
    points = rng.normal(size=(8, 32))[rng.integers(0, 8, 3000)] + 0.7 * rng.normal(size=(3000, 32))
    points[100:400] = points[7]
    odd = [(9001, None), (9002, [0.0] * 32), (9003, [None] + [1.0] * 31), (9004, [float("nan")] * 32), (9005, [1.0, 2.0])]
    df = spark.createDataFrame([*enumerate(points.tolist()), *odd], "vec_id long, embedding array<double>")
    got = nearest_vectors(df, df["vec_id"] % 50 == 0).toPandas().sort_values(["query_id", "rank"])
    unit = points / np.linalg.norm(points, axis=1, keepdims=True)
    hits = 0
    for q, found in got.groupby("query_id"):
        cosines = unit @ unit[q]
        cosines[q] = -9
        assert list(found["rank"]) == [1, 2, 3, 4, 5]
        assert found["score"].to_numpy() == pytest.approx(cosines[found["vec_id"]])
        hits += len({*found["vec_id"]} & {*np.lexsort((np.arange(3000), -cosines.round(12)))[:5]})
    assert hits >= 0.9 * 5 * 60
    assert nearest_vectors(df.limit(0), df["vec_id"] == 0).count() == 0
    assert nearest_vectors(df.where("vec_id < 3"), df["vec_id"] == 0).count() == 2


@pytest.mark.parametrize("spread", [0.3, 30.0])
def test_neighbours_in_a_table_of_many_lists(spark, spread):
    """Vectors in tight groups need few of the 81 lists, those spread evenly need most."""
    rng = np.random.default_rng(4)
    points = rng.normal(size=(200, 64))[rng.integers(0, 200, 40_000)] + spread * rng.normal(size=(40_000, 64))
    df = spark.createDataFrame(pa.table({"vec_id": np.arange(40_000), "embedding": list(points)}))
    got = nearest_vectors(df, df["vec_id"] % 200 == 0).toPandas().groupby("query_id")["vec_id"].agg(set)
    unit = points / np.linalg.norm(points, axis=1, keepdims=True)
    hits = 0
    for q in range(0, 40_000, 200):
        cosines = unit @ unit[q]
        cosines[q] = -9
        hits += len(got[q] & {*np.argpartition(-cosines, 5)[:5]})
    assert hits >= 0.9 * 5 * 200
