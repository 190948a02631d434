"""Written tables come back with the schema they were written with."""

from __future__ import annotations

from panelstats.operators.summary import rank_entities
from panelstats.sources.tables import write_table
from tests.conftest import obs_frame


def test_partition_codes_stay_text(spark, tmp_path):
    rows = [("a", "2000", "007", 1.0), ("b", "2000", "007", 2.0)]
    out = write_table(obs_frame(spark, rows), str(tmp_path / "codes"), ["indicator"])
    assert sorted(tuple(r) for r in out.collect()) == rows


def test_empty_partitioned_table(spark, tmp_path):
    assert write_table(obs_frame(spark, []), str(tmp_path / "none"), ["indicator"]).collect() == []


def test_files_do_not_grow_with_tasks(spark, tmp_path):
    rows = [(f"e{i}", "2000", f"i{i % 3}", 1.0) for i in range(300)]
    write_table(obs_frame(spark, rows).repartition(16), str(tmp_path / "many"), ["indicator"])
    assert len(list((tmp_path / "many").rglob("*.parquet"))) <= 6


def test_a_mean_of_zero_has_no_sign(spark):
    means = spark.createDataFrame([("i", "e", 0.0, 0.0)], "indicator string, entity string, mean_value double, min_value double")
    assert str(rank_entities(means).first()["mean_value"]) == "0.0"
