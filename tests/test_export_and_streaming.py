"""The CSV export round trip and the streaming jobs' restart behaviour."""

import tempfile
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from panelstats.operators.summary import series_moments
from panelstats.sources.export import read_pairs_csv, write_pairs_csv
from panelstats.sources.observations import load_observations
from panelstats.sources.tables import read_raw_rows
from panelstats.streaming.observations import (
    latest_snapshot,
    read_observations,
    read_raw_stream,
    start_observation_ingest,
    start_scatter_export,
    start_series_moments,
    start_snapshot_refresh,
)

CAUGHT_UP = {"availableNow": True}


def test_export_round_trip(spark):
    rows = [("ABC2004", 1.0 / 3, 1.23456789e10), ("KVR0001234 1999", -0.0, 5e-324),
            ('Q"uote,2001', 6.05e11, 1e300), ("CR2004\r", 1.5, 2.5),
            (" lead 2004 ", 1.0, 2.0), ("NL\n2004", 1.0, 2.0), ("back\\slash\"", 3.0, 4.0)]
    df = spark.createDataFrame(rows, "key string, y double, x double")
    path = tempfile.mkdtemp(prefix="export-") + "/out"
    write_pairs_csv(df, path)
    back = sorted(tuple(r) for r in read_pairs_csv(spark, path).collect())
    assert back == sorted(rows)


def write_raw(folder: Path, name: str, rows):
    names = ["country_name", "country_code", "indicator_name", "indicator_code", "year", "value"]
    cols = list(zip(*rows)) if rows else [[] for _ in names]
    table = pa.table({n: pa.array(list(c), pa.string()) for n, c in zip(names, cols)})
    pq.write_table(table, folder / name)


# Made-up raw observation rows for the streaming tests.
BATCH_1 = [("A", "AAA", "co2", "EN.ATM.CO2E.PC", "2004", "1.5"),
           ("A", "AAA", "co2", "EN.ATM.CO2E.PC", "2004", "1.5"),
           ("B", "", "co2", "EN.ATM.CO2E.PC", "2004", "2"),
           ("C", "CCC", "gdp", "NY.GDP.PCAP.CD", "2005", "n/a")]
BATCH_2 = [("A", "AAA", "gdp", "NY.GDP.PCAP.CD", "2004", "10"),
           ("C", "CCC", "co2", "EN.ATM.CO2E.PC", "2005", "3"),
           ("D", "DDD", "x", "ZZ.OTHER", " 1999", "7")]


def test_ingest_restarts_without_loss_or_repeats(spark):
    root = Path(tempfile.mkdtemp(prefix="stream-"))
    landing = root / "landing"
    landing.mkdir()
    table, ckpt = str(root / "obs"), str(root / "ckpt")
    moments, mckpt = str(root / "moments"), str(root / "mckpt")
    export, eckpt = str(root / "export"), str(root / "eckpt")

    def run():
        src = read_raw_stream(spark, str(landing))
        for q in (start_observation_ingest(src, table, ckpt, CAUGHT_UP),
                  start_series_moments(read_raw_stream(spark, str(landing)), moments, mckpt,
                                       CAUGHT_UP),
                  start_scatter_export(read_raw_stream(spark, str(landing)), export, eckpt,
                                       "EN.ATM.CO2E.PC", "NY.GDP.PCAP.CD", CAUGHT_UP)):
            q.awaitTermination()

    write_raw(landing, "part-1.parquet", BATCH_1)
    run()
    assert read_observations(spark, table).count() == 3
    assert read_pairs_csv(spark, export).count() == 0
    run()  # restart with nothing new: nothing repeated
    assert read_observations(spark, table).count() == 3
    write_raw(landing, "part-2.parquet", BATCH_2)
    run()
    got = sorted(tuple(r) for r in read_observations(spark, table).collect())
    assert got == sorted([("AAA", "2004", "EN.ATM.CO2E.PC", 1.5)] * 2 + [
        ("CCC", "2005", "NY.GDP.PCAP.CD", 0.0), ("AAA", "2004", "NY.GDP.PCAP.CD", 10.0),
        ("CCC", "2005", "EN.ATM.CO2E.PC", 3.0), ("DDD", " 1999", "ZZ.OTHER", 7.0)])
    # the GDP row arrived after both CO2 copies and still pairs with each of them
    pairs = sorted(tuple(r) for r in read_pairs_csv(spark, export).collect())
    assert pairs == [("AAA2004", 1.5, 10.0), ("AAA2004", 1.5, 10.0), ("CCC2005", 3.0, 0.0)]
    m = {r["indicator"]: r for r in latest_snapshot(spark, moments).collect()}
    assert (m["EN.ATM.CO2E.PC"]["n"], m["EN.ATM.CO2E.PC"]["total"]) == (3, 6.0)
    assert m["EN.ATM.CO2E.PC"]["max_value"] == 3.0 and m["ZZ.OTHER"]["mean"] == 7.0


def test_refreshed_result_after_restart_equals_batch_result(spark, data_dir):
    root = Path(tempfile.mkdtemp(prefix="refresh-"))
    landing = root / "landing"
    landing.mkdir()
    table, snaps = str(root / "obs"), str(root / "snaps")
    raw = pq.read_table(data_dir / "sf0.001" / "indicator_rows.parquet")
    half = raw.num_rows // 2
    pq.write_table(raw.slice(0, half), landing / "part-1.parquet")

    def compute(obs):
        return series_moments(obs)

    def run():
        ingest = start_observation_ingest(read_raw_stream(spark, str(landing)), table,
                                          str(root / "ingest"), CAUGHT_UP)
        ingest.awaitTermination()
        refresh = start_snapshot_refresh(spark, table, compute, snaps, str(root / "refresh"),
                                         CAUGHT_UP)
        refresh.awaitTermination()

    run()
    first = {r["indicator"]: r["n"] for r in latest_snapshot(spark, snaps).collect()}
    pq.write_table(raw.slice(half), landing / "part-2.parquet")
    run()
    got = sorted(tuple(r) for r in latest_snapshot(spark, snaps).collect())
    want = sorted(tuple(r) for r in compute(read_observations(spark, table)).collect())
    assert got == want
    assert sum(first.values()) < sum(r[1] for r in got)
    source = str(data_dir / "sf0.001" / "indicator_rows.parquet")
    batch = load_observations(read_raw_rows(spark, source))
    assert read_observations(spark, table).count() == batch.count()
