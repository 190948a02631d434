"""Quote-aware CSV lines, the every-comma rule and line quarantine."""

from panelstats.operators.quality import malformed_lines
from panelstats.sources.lines import (
    HEADER,
    observations_from_split_lines,
    parse_csv_lines,
    project_lines,
)
from panelstats.sources.observations import latest_observations, load_observations

# Made-up indicator lines for the test (names and values are invented).
LINES = [
    "\ufeff" + HEADER,
    "Aland,AAA,Target,T,2004,1.5",
    "Aland,AAA,Target,T,2005,",
    "Bland,BBB,Target,T,2004,n/a",
    "Bland,BBB,Target,T,2005,1e3",
    "Cland,,Target,T,2004,3",
    "Cland,CCC,Target,T,,4",
    '"Dland, Rep.",DDD,Target,T,2004,5',
    'Eland,EEE,Target,T,2004,"7"',
    "Fland,FFF,Target,T,2004,8,extra",
    "Aland,AAA,Other,Z,2004,9",
    "",
    "Gland,GGG,Target\r",
    '"Hl ""the"" and",HHH,Target,T,2006,2\r',
    '"Unterminated, still,HHH,T',
    HEADER,
]


def lines_df(spark):
    return spark.createDataFrame(list(enumerate(LINES, start=1)), "line_no long, line string")


def test_quote_aware_records(spark):
    rows = {r["line_no"]: r for r in parse_csv_lines(lines_df(spark)).collect()}
    assert 1 not in rows and 12 not in rows and 16 not in rows  # headers and empty lines
    assert rows[8]["country_name"] == "Dland, Rep." and rows[8]["value"] == "5"
    assert rows[9]["value"] == "7"
    assert rows[10]["value"] == "8"
    assert rows[6]["country_code"] is None and rows[7]["year"] is None
    assert rows[3]["value"] is None
    assert rows[14]["country_name"] == 'Hl "the" and' and rows[14]["value"] == "2"
    assert rows[13]["indicator_code"] is None and rows[13]["indicator_name"] == "Target"
    assert rows[15]["country_name"] == "Unterminated, still,HHH,T" and rows[15]["country_code"] is None


def test_quote_aware_observations(spark):
    obs = load_observations(parse_csv_lines(lines_df(spark)), ["T"])
    got = sorted((r.entity, r.period, r.value) for r in obs.collect())
    assert got == [("AAA", "2004", 1.5), ("AAA", "2005", 0.0), ("BBB", "2004", 0.0),
                   ("BBB", "2005", 1000.0), ("DDD", "2004", 5.0), ("EEE", "2004", 7.0),
                   ("FFF", "2004", 8.0), ("HHH", "2006", 2.0)]


def test_every_comma_rule(spark):
    obs = observations_from_split_lines(lines_df(spark), ["T"])
    got = sorted((r.entity, r.period, r.value) for r in obs.collect())
    # a quoted name holding a comma shifts its fields and the line is lost;
    # "7" is not a number; the trailing carriage return is stripped from the value
    assert got == [("AAA", "2004", 1.5), ("AAA", "2005", 0.0), ("BBB", "2004", 0.0),
                   ("BBB", "2005", 1000.0), ("EEE", "2004", 0.0), ("FFF", "2004", 8.0),
                   ("HHH", "2006", 2.0)]


def test_project_lines_keeps_every_line(spark):
    rows = {r["line_no"]: r for r in project_lines(lines_df(spark)).collect()}
    assert len(rows) == len(LINES)
    assert rows[1]["entity_name"].startswith("\ufeff")
    assert rows[12]["entity_name"] == "" and rows[12]["entity"] is None
    assert rows[8]["entity"] == ' Rep."'
    assert rows[13]["indicator_name"] == "Target\r" and rows[13]["indicator"] is None


def test_malformed_reasons(spark):
    got = {r["line_no"]: r["reason"] for r in malformed_lines(lines_df(spark)).collect()}
    assert got == {1: "header", 3: "bad_value", 4: "bad_value", 6: "missing_key",
                   7: "missing_key", 10: "extra_fields", 12: "empty", 13: "short",
                   15: "short", 16: "header"}


def test_leading_commas_keep_their_fields(spark):
    lines = spark.createDataFrame([(1, ",AAA,Ind,T,2004,5"), (2, ",,Ind,T,2004,5"), (3, 'Aland,AAA,"a, b",,2004,5')],
                                  "line_no long, line string")
    got = [tuple(r)[1:] for r in parse_csv_lines(lines).orderBy("line_no").collect()]
    assert got == [(None, "AAA", "Ind", "T", "2004", "5"), (None, None, "Ind", "T", "2004", "5"),
                   ("Aland", "AAA", "a, b", None, "2004", "5")]
    assert {r["line_no"]: r["reason"] for r in malformed_lines(lines).collect()} == {2: "missing_key"}
    assert load_observations(parse_csv_lines(lines)).where("indicator is null").count() == 1


def test_the_last_line_wins(spark):
    lines = spark.createDataFrame([(5, "n,A,i,T,2004,"), (2, "n,A,i,T,2004,7"), (9, "n,A,i,,2004,3"), (8, "n,A,i,,2004,4")],
                                  "line_no long, line string")
    got = {tuple(r) for r in latest_observations(parse_csv_lines(lines)).collect()}
    assert got == {("A", "2004", "T", 0.0, 5), ("A", "2004", None, 3.0, 9)}
