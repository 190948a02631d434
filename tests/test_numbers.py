"""The value number rule and its defect reasons."""

import pytest

from panelstats.functions.keys import compose_key, split_key
from panelstats.functions.numbers import parse_value, value_defect

CASES = [
    # text, value under the zero policy, defect reason
    ("1.5", 1.5, None),
    ("  2 ", 2.0, None),
    ("\t-3.25\r", -3.25, None),
    ("+.5", 0.5, None),
    ("1.", 1.0, None),
    ("1.234560E+05", 123456.0, None),
    ("6.05e+11", 6.05e11, None),
    ("0", 0.0, None),
    (None, 0.0, "null"),
    ("", 0.0, "empty"),
    ("   ", 0.0, "empty"),
    ("NaN", 0.0, "not_finite"),
    ("-Infinity", 0.0, "not_finite"),
    ("inf", 0.0, "not_finite"),
    ("1e999", 0.0, "not_finite"),
    ("n/a", 0.0, "not_a_number"),
    ("..", 0.0, "not_a_number"),
    ("-", 0.0, "not_a_number"),
    ("12.5%", 0.0, "not_a_number"),
    ("1,234.50", 0.0, "not_a_number"),
    ("1d", 0.0, "not_a_number"),
    ("0x1p3", 0.0, "not_a_number"),
    ("1_000", 0.0, "not_a_number"),
    ('"7"', 0.0, "not_a_number"),
    ("1.5\u00a0", 0.0, "not_a_number"),
    ("1.5\u2028", 0.0, "not_a_number"),
]


@pytest.fixture(scope="module")
def parsed(spark):
    df = spark.createDataFrame([(i, t) for i, (t, _, _) in enumerate(CASES)], "i int, t string")
    rows = df.select("i", parse_value("t").alias("v"), parse_value("t", "null").alias("n"),
                     value_defect("t").alias("why")).orderBy("i").collect()
    return rows


def test_zero_policy(parsed):
    for (text, want, _), row in zip(CASES, parsed):
        assert row["v"] == want, text


def test_null_policy_marks_exactly_the_defects(parsed):
    for (text, _, why), row in zip(CASES, parsed):
        assert (row["n"] is None) == (why is not None), text


def test_defect_reasons(parsed):
    for (text, _, why), row in zip(CASES, parsed):
        assert row["why"] == why, text


def test_keys_round_trip(spark):
    df = spark.createDataFrame(
        [("ABC", "2004"), ("KVR0001234 ", "1999"), ("X", " 1999"), ("", "12")],
        "entity string, period string")
    e, p = split_key("key")
    rows = df.select("entity", "period", compose_key().alias("key")).select(
        "entity", "period", "key", e.alias("e"), p.alias("p")).collect()
    assert rows[0]["key"] == "ABC2004" and (rows[0]["e"], rows[0]["p"]) == ("ABC", "2004")
    assert (rows[1]["e"], rows[1]["p"]) == ("KVR0001234 ", "1999")
    # a period that is not four characters long splits wrongly by design
    assert (rows[2]["e"], rows[2]["p"]) == ("X ", "1999")
    assert (rows[3]["e"], rows[3]["p"]) == ("", "12")
