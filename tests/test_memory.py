"""What one task reads and sorts stays small, and session settings are put back."""

from panelstats.plans import jobs
from panelstats.session import SPLIT_BYTES, small_splits
from panelstats.sources.observations import RAW_SCHEMA
from panelstats.streaming import jobs as streaming
from tests.conftest import obs_frame

ROW = ("Aland", "ALA", "Output", "OUT", "2000", "1.5")

SPLITS = "spark.sql.files.maxPartitionBytes"
OPEN_FILES = "spark.sql.maxConcurrentOutputFileWriters"


def table_folder(spark, path) -> str:
    rows = [ROW, ROW, (*ROW[:4], "2001", "2.5")]
    spark.createDataFrame(rows, RAW_SCHEMA).write.parquet(f"{path}/indicator_rows.parquet")
    return str(path)


def test_table_jobs_read_in_small_splits(spark):
    before, seen = spark.conf.get(SPLITS), []

    @jobs.table_job()
    def some_job(spark, folder):
        seen.append(int(spark.conf.get(SPLITS)))
        return obs_frame(spark, [("E", "2000", "I", 1.0)])

    assert some_job(spark, "").count() == 1
    assert seen == [SPLIT_BYTES]
    with small_splits(spark, 1000), small_splits(spark, 2000):
        assert spark.conf.get(SPLITS) == "1000"
    assert spark.conf.get(SPLITS) == before


def test_distinct_observations_are_found_in_small_splits(spark, tmp_path, monkeypatch):
    seen, dedupe = [], jobs.summary.dedupe_observations

    def watched(obs):
        seen.append(int(spark.conf.get(SPLITS)))
        return dedupe(obs)

    monkeypatch.setattr(jobs.summary, "dedupe_observations", watched)
    assert jobs.dedupe_observations_job(spark, table_folder(spark, tmp_path)).count() == 2
    assert seen == [SPLIT_BYTES]


def test_ingest_writes_without_sorting_by_indicator(spark, tmp_path, monkeypatch):
    before, seen, wait = spark.conf.get(OPEN_FILES), [], streaming.run_until_caught_up

    def watched(queries):
        seen.append(spark.conf.get(OPEN_FILES))
        wait(queries)

    monkeypatch.setattr(streaming, "run_until_caught_up", watched)
    assert streaming.streaming_load_observations_job(spark, table_folder(spark, tmp_path)).count() == 3
    assert seen == [str(streaming.OPEN_FILES)]
    assert spark.conf.get(OPEN_FILES) == before
