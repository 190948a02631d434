"""Small whole-table operators: CSV files, value coercion, keys, medians."""

import tempfile
from pathlib import Path

from panelstats.functions.keys import compose_keys, split_keys
from panelstats.operators.correlate import pair_indicators, series_centered_corr
from panelstats.operators.quantiles import series_median, series_quartiles
from panelstats.sources.lines import HEADER, read_indicator_csv
from panelstats.sources.observations import coerce_values, load_observations
from tests.conftest import obs_frame


def test_read_indicator_csv_files(spark):
    folder = Path(tempfile.mkdtemp(prefix="csv-"))
    # made-up file content for the test
    (folder / "part-1.csv").write_text(
        HEADER + "\n" + '"Dland, Rep.",DDD,Target,T,2004,5\r\nAland,AAA,Target,T,2005,x\n',
        encoding="utf-8")
    quoted = load_observations(read_indicator_csv(spark, str(folder)), ["T"]).collect()
    assert sorted((r.entity, r.value) for r in quoted) == [("AAA", 0.0), ("DDD", 5.0)]
    plain = load_observations(read_indicator_csv(spark, str(folder), quoted=False), ["T"])
    assert [(r.entity, r.value) for r in plain.collect()] == [("AAA", 0.0)]


def test_coerce_values_policies(spark):
    df = spark.createDataFrame([("a", " 1.5"), ("b", "n/a")], "k string, value_raw string")
    assert [r.value for r in coerce_values(df).orderBy("k").collect()] == [1.5, 0.0]
    assert [r.k for r in coerce_values(df, on_bad="drop").collect()] == ["a"]


def test_keys_and_pairs(spark):
    obs = obs_frame(spark, [("AAA", "2004", "T", 1.0), ("AAA", "2004", "X", 2.0),
                            ("BBB", "2004", "T", 3.0)])
    pairs = compose_keys(pair_indicators(obs, "X", "T"))
    row = split_keys(pairs.select("key", "x", "y")).collect()[0]
    assert (row.key, row.entity, row.period, row.x, row.y) == ("AAA2004", "AAA", "2004", 2.0, 1.0)
    corr = series_centered_corr(obs, "T").collect()[0]
    assert corr.n_pairs == 1 and corr.corr is None


def test_median_and_quartiles(spark):
    obs = obs_frame(spark, [(f"e{i}", "2000", "S", float(v)) for i, v in
                            enumerate([1, 2, 3, 4, 5, 6, 7, 13])])
    assert series_median(obs).collect()[0].median == 4.5
    q = series_quartiles(obs).collect()[0]
    assert (q.q1, q.q3) == (2.0, 7.0)
