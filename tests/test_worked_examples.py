"""Small series with results worked out by hand."""

import pytest

from panelstats.operators.catalogue import label_indicators, unknown_indicators
from panelstats.operators.quality import invalid_values
from panelstats.operators.regression import target_regression
from panelstats.operators.scale import min_max_scale, trim_then_scale
from panelstats.operators.summary import dedupe_observations, duplicate_keys, entity_coverage, series_coverage, top_entities_since
from panelstats.operators.trim import trim_outliers
from tests.conftest import obs_frame

# Made-up observations: T has the outlier 100, C is constant, and one row is repeated.
OBS = [("A", "2003", "T", 1.0), ("A", "2004", "T", 2.0), ("B", "2005", "T", 3.0), ("B", "2006", "T", 4.0),
       ("C", "2005", "T", 5.0), ("C", "2006", "T", 6.0), ("C", "2007", "T", 100.0),
       ("A", "2005", "C", 5.0), ("A", "2005", "C", 5.0), ("A", "2005", "C", 7.0), ("B", " 2005", "K", 2.0), ("B", "2005", "K", 2.0)]


def values(df, indicator):
    return sorted((r.entity, r.period, r.value) for r in df.where(f"indicator = '{indicator}'").collect())


def test_scaling_before_and_after_trimming(spark):
    obs = obs_frame(spark, OBS)
    assert [v for *_, v in values(min_max_scale(obs), "T")] == pytest.approx([0, 1 / 99, 2 / 99, 3 / 99, 4 / 99, 5 / 99, 1])
    assert {v for *_, v in values(min_max_scale(obs), "K")} == {None}
    # Quartiles 2 and 6 put the upper fence at 12.
    assert [v for *_, v in values(trim_then_scale(trim_outliers(obs)), "T")] == pytest.approx([0, 0.2, 0.4, 0.6, 0.8, 1])


def test_recent_ranking_uses_fences_of_all_years(spark):
    top = top_entities_since(trim_outliers(obs_frame(spark, OBS)), 2005, 10).where("indicator = 'T'")
    assert sorted(tuple(r)[1:] for r in top.collect()) == [(1, "C", 5.5), (2, "B", 3.5)]


def test_labels_and_codes_of_the_catalogue(spark):
    catalogue = spark.createDataFrame(
        [("T", "Target", "Area: Part", "t", "Annual", None, "d", "s", "active"),
         ("Z", "Unused", "Area: Part", None, "Annual", None, "d", "s", "active")],
        "indicator_code string, indicator_name string, topic string, unit string, periodicity string, "
        "aggregation_method string, definition string, source string, status string")
    labelled = label_indicators(obs_frame(spark, OBS), catalogue)
    assert labelled.count() == len(OBS)
    assert {(r.indicator, r.label, r.topic, r.unit) for r in labelled.collect()} == {
        ("T", "Target", "Area: Part", "t"), ("C", None, None, None), ("K", None, None, None)}
    raw = spark.createDataFrame([("T",), ("C",), ("C",)], "indicator_code string")
    found = {r[0]: tuple(r)[1:] for r in unknown_indicators(raw, catalogue).collect()}
    assert set(found) == {"C", "Z"}


def test_coverage_and_repeated_keys(spark):
    obs = obs_frame(spark, OBS)
    series = {r.indicator: tuple(r)[1:] for r in series_coverage(obs).collect()}
    # rows, entities, periods, keys, first and last period
    assert series == {"T": (7, 3, 5, 7, "2003", "2007"), "C": (3, 1, 1, 1, "2005", "2005"), "K": (2, 1, 2, 2, " 2005", "2005")}
    entities = {(r.indicator, r.entity): tuple(r)[2:] for r in entity_coverage(obs).collect()}
    assert entities["C", "A"] == (3, 1, "2005", "2005") and entities["T", "C"] == (3, 3, "2005", "2007")
    assert [(r.indicator, r.entity, r.period, r.n_rows, r.n_values) for r in duplicate_keys(obs).collect()] == [
        ("C", "A", "2005", 3, 2)]
    assert dedupe_observations(obs).count() == len(OBS) - 1


def test_defects_are_named(spark):
    texts = ["1.5", " 2 ", "", None, "n/a", "-Infinity", "1e999", "1,234"]
    raw = spark.createDataFrame([("n", "c", "i", "I", "2000", t) for t in texts],
                                "country_name string, country_code string, indicator_name string, "
                                "indicator_code string, year string, value string")
    assert invalid_values(raw).count() == 6


@pytest.mark.parametrize("constant", [0.1, 5.01, 123.4])
def test_a_constant_feature_has_no_coefficients(spark, constant):
    """The feature has other values elsewhere, but is constant where all series meet."""
    obs = [(f"e{i}", "2000", ind, v) for i in range(43) for ind, v in (("Y", i * 0.7), ("X", constant), ("W", (i * 7) % 11 + 0.1))]
    obs += [("lone", "2001", "X", 9.0), ("lone", "2002", "X", -4.0)]
    got = target_regression(obs_frame(spark, obs), "Y", ["X", "W"]).collect()
    assert [(r.coefficient, r.n_rows, r.r2) for r in got] == [(None, 43, None)] * 3
