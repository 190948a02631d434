"""Merging and auditing a newer release, and jobs that leave one complete result."""

import tempfile
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from panelstats.operators.releases import merge_release, release_changes
from panelstats.operators.repair import repair_records, repaired_observations
from panelstats.plans import jobs
from panelstats.plans.report import indicator_report, report_top_entities
from panelstats.session import list_folder, materialize, temporary_tables
from panelstats.sources.export import ExportFolder
from tests.conftest import assert_frames_match, obs_frame

# Made-up observations; a key may be stored several times, also with different values.
STORED = [("A", "2000", "T", 1.0), ("A", "2000", "T", 1.0), ("A", "2000", "T", 2.0), ("A", "2001", "T", 3.0),
          ("B", " 2000", "T", 4.0), ("B", "2000", "U", -0.0), ("C", "2000", "U", 5.0), ("C", "2000", None, 6.0)]
RELEASE = [("A", "2000", "T", 2.0), ("B", "2000", "T", 9.0), ("B", "2000", "U", 0.0), ("C", "2000", "U", 0.0),
           ("C", "2000", None, 7.0), ("D", "2000", "V", 8.0)]


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_release_replaces_its_keys_and_keeps_the_rest(spark):
    stored, release = obs_frame(spark, STORED), obs_frame(spark, RELEASE)
    merged = merge_release(stored, release)
    assert rows(merged) == sorted([*RELEASE, ("A", "2001", "T", 3.0), ("B", " 2000", "T", 4.0)], key=repr)
    assert rows(merge_release(merged, release)) == rows(merged)
    nothing = obs_frame(spark, [])
    assert rows(merge_release(stored, nothing)) == sorted(STORED, key=repr)
    assert rows(merge_release(nothing, release)) == sorted(RELEASE, key=repr)


def test_changes_are_counted_per_key(spark):
    got = {r["indicator"]: tuple(r)[1:] for r in
           release_changes(obs_frame(spark, STORED), obs_frame(spark, RELEASE)).collect()}
    # added, lacking, confirmed, revised
    assert got == {"T": (1, 2, 1, 0), "U": (0, 0, 1, 1), None: (0, 0, 0, 1), "V": (1, 0, 0, 0)}


def test_release_jobs_keep_their_laws(spark, data_dir):
    folder = str(data_dir / "odd")
    stored, release = jobs.observations(spark, folder), jobs.newer_release(spark, folder).cache()
    keys = {tuple(r) for r in release.select("entity", "period", "indicator").collect()}
    untouched = sum(tuple(r) not in keys for r in stored.select("entity", "period", "indicator").collect())
    assert jobs.merge_release_job(spark, folder).count() == release.count() + untouched
    sizes = {r["indicator"]: r["count"] for r in release.groupBy("indicator").count().collect()}
    for r in jobs.release_changes_job(spark, folder).collect():
        assert r["n_added"] + r["n_confirmed"] + r["n_revised"] == sizes.get(r["indicator"], 0)


def pairs(spark, made):
    return spark.createDataFrame(made, "key string, y double, x double")


def test_an_export_replaces_the_one_before(spark):
    path = tempfile.mkdtemp(prefix="export-") + "/out"
    export = ExportFolder(spark, path)
    second = [('B, "b" 2001', 0.1, 1e300), (" C2001 ", 3.0, 4.0)]
    export.replace(pairs(spark, [("A2000", 1.0, 2.0)] * 3))
    for _ in range(2):
        export.replace(pairs(spark, second))
        assert rows(export.read()) == sorted(second)
    export.replace(pairs(spark, []))
    assert rows(export.read()) == []


def test_a_folder_of_others_is_left_alone(spark):
    folder = Path(tempfile.mkdtemp(prefix="export-"))
    (folder / "notes.txt").write_text("not an export")
    with pytest.raises(FileExistsError):
        ExportFolder(spark, str(folder))
    assert (folder / "notes.txt").read_text() == "not an export"


def test_refreshed_export_holds_the_newer_release_only(spark, data_dir):
    folder = str(data_dir / "sf0.001")
    out = tempfile.mkdtemp(prefix="export-") + "/out"
    got = rows(jobs.refresh_scatter_export(spark, folder, out))
    codes = [jobs.REPORT_TARGET, jobs.GDP_PER_CAPITA]
    newer = jobs.load_observations_from_text_job(spark, folder).where(f"indicator in {tuple(codes)}")
    assert got == rows(jobs.scatter_pairs(newer)) and got


def test_finished_jobs_leave_only_their_result(spark, data_dir):
    root = spark.sparkContext.getCheckpointDir()

    def left(kind):
        return {f.getPath().getName() for f in list_folder(spark, f"{root}/{kind}")}

    before, tables = left("intermediate"), left("tables")
    report = jobs.indicator_report_job(spark, str(data_dir / "sf0.001"))
    assert left("intermediate") == before
    assert len(left("tables") - tables) == 1
    assert report.count() == 6
    with pytest.raises(ZeroDivisionError), temporary_tables(spark):
        materialize(spark.range(3))
        raise ZeroDivisionError
    assert left("intermediate") == before


def test_report_and_rankings_equal_the_separate_jobs(spark, data_dir):
    folder = str(data_dir / "sf0.001")
    both = jobs.report_with_rankings_job(spark, folder)
    report = jobs.indicator_report_job(spark, folder)
    ranking = jobs.indicator_report_top_entities_job(spark, folder)
    assert_frames_match(both.select(*report.columns).distinct().toPandas(), report.toPandas())
    assert_frames_match(both.select(*ranking.columns).toPandas(), ranking.toPandas())


def test_records_are_repaired_or_quarantined(spark):
    """Made-up records with the defects of published files."""
    catalogue = spark.createDataFrame([("AB.c",), ("X.1",), ("x.1",)], "indicator_code string")
    made = [("Aland", "AAA", "AB.c", "2000", "1"), ("Aland", " AAA\t", "ab.C", " 2000", "1,234.50"), ("Aland", None, "X.1", "2000", " 2 "),
            ("Aland", "", "X.1 ", "2001", "12,34"), ("Bland", "B1", "other", "2000", "-1,000"), ("Bland", "B2", "x.1", "199", "1"),
            ("Bland", None, "x.1", "1999", "1"), (None, None, "x.1", "1999", "1"), ("Cland", "CCC", "É", "1999", None)]
    raw = spark.createDataFrame([(n, c, None, i, y, v) for n, c, i, y, v in made], ", ".join(
        f"{c} string" for c in ["country_name", "country_code", "indicator_name", "indicator_code", "year", "value"]))
    records = repair_records(raw, catalogue)
    assert rows(repaired_observations(records)) == sorted([
        ("AAA", "2000", "AB.c", 1.0, False), ("AAA", "2000", "AB.c", 1234.5, True), ("AAA", "2000", "X.1", 2.0, True),
        ("B1", "2000", "other", -1000.0, True)])
    left = [(r.country_name, r.value, r.reason) for r in records.where("reason is not null").collect()]
    assert sorted(left, key=repr) == sorted([("Aland", "12,34", "bad_value"), ("Bland", "1", "bad_year"), ("Bland", "1", "no_entity"),
                                             (None, "1", "no_entity"), ("Cland", None, "bad_value")], key=repr)


def test_impact_of_a_release_on_the_report(spark, data_dir):
    folder = str(data_dir / "sf0.001")
    impact = {r.indicator: r for r in jobs.release_impact_job(spark, folder).collect()}
    before = {r.indicator: r for r in jobs.indicator_report_job(spark, folder).collect()}
    merged = jobs.merge_release_job(spark, folder)
    after = {r.indicator: r for r in indicator_report(merged).collect()}
    tops = [{(r.indicator, r.entity) for r in report_top_entities(o).collect()} for o in (jobs.observations(spark, folder), merged)]
    assert impact.keys() == after.keys()
    for ind, r in impact.items():
        assert (r.n_before, r.n_after) == (before[ind].n, after[ind].n)
        assert (r.mean_before, r.mean_after) == pytest.approx((before[ind]["mean"], after[ind]["mean"]))
        assert (r.corr_before is None) == (ind == jobs.REPORT_TARGET) and r.corr_after == (after[ind]["corr"] and pytest.approx(after[ind]["corr"]))
        assert r.n_entered == sum(i == ind for i, _ in tops[1] - tops[0])


def test_merging_computes_the_release_once(spark):
    seen = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def counted(entity):
        seen.add(1)
        return entity

    release = obs_frame(spark, [(f"E{i}", "2000", "I", float(i)) for i in range(5)]).withColumn("entity", counted("entity"))
    stored = obs_frame(spark, [("E0", "2000", "I", 9.0), ("E9", "2000", "I", 9.0)])
    assert sorted(r["value"] for r in merge_release(stored, release).collect()) == [0.0, 1.0, 2.0, 3.0, 4.0, 9.0]
    assert seen.value == 5
