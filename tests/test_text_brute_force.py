"""The quote-aware line parser, the line quarantine and text ingest against a
character-by-character implementation of the same rules, on every line of the
test files."""

import math
import re

import pyarrow.parquet as pq
import pytest

from panelstats.operators.quality import malformed_lines
from panelstats.plans import jobs
from panelstats.sources.lines import HEADER, parse_csv_lines
from panelstats.sources.observations import load_observations

DECIMAL = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")


def clean(line):
    if line.startswith("\ufeff"):
        line = line[1:]
    return line[:-1] if line.endswith("\r") else line


def split_fields(line):
    fields, i, n = [], 0, len(line)
    while True:
        if i < n and line[i] == '"':
            j, buf = i + 1, []
            while j < n:
                if line[j] == '"':
                    if j + 1 < n and line[j + 1] == '"':
                        buf.append('"')
                        j += 2
                        continue
                    j += 1
                    break
                buf.append(line[j])
                j += 1
            k = line.find(",", j)
            buf.append(line[j:] if k == -1 else line[j:k])
            fields.append("".join(buf))
            if k == -1:
                return fields
            i = k + 1
        else:
            k = line.find(",", i)
            if k == -1:
                fields.append(line[i:])
                return fields
            fields.append(line[i:k])
            i = k + 1


def number(text):
    if text is None:
        return None
    s = text.strip("".join(chr(c) for c in range(0x21)))
    if not DECIMAL.fullmatch(s):
        return None
    v = float(s)
    return v if math.isfinite(v) else None


def brute(lines):
    records, reasons = {}, {}
    for no, line in lines:
        c = clean(line)
        if c == "":
            reasons[no] = "empty"
            continue
        if c == HEADER:
            reasons[no] = "header"
            continue
        f = split_fields(c)
        six = [(f[k] if k < len(f) and f[k] != "" else None) for k in range(6)]
        records[no] = six
        if len(f) < 6:
            reasons[no] = "short"
        elif len(f) > 6:
            reasons[no] = "extra_fields"
        elif six[1] is None or six[4] is None:
            reasons[no] = "missing_key"
        elif number(six[5]) is None:
            reasons[no] = "bad_value"
    return records, reasons


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def folder(request, data_dir):
    path = data_dir / request.param
    table = pq.read_table(path / "indicator_lines.parquet", columns=["line_no", "line"])
    return path, list(zip(table["line_no"].to_pylist(), table["line"].to_pylist()))


def test_parser_and_quarantine_match_brute_force(spark, folder):
    path, lines = folder
    want_records, want_reasons = brute(lines)
    lines_df = jobs.raw_lines(spark, str(path))
    got = {r[0]: list(r[1:]) for r in parse_csv_lines(lines_df).collect()}
    assert got == want_records
    got_reasons = {r["line_no"]: r["reason"] for r in malformed_lines(lines_df).collect()}
    assert got_reasons == want_reasons


def test_text_ingest_matches_brute_force(spark, folder):
    path, lines = folder
    records, _ = brute(lines)
    want = sorted((f[1], f[4], f[3] or "", number(f[5]) if number(f[5]) is not None else 0.0)
                  for f in records.values() if f[1] and f[4])
    got = sorted((r[0], r[1], r[2] or "", r[3]) for r in
                 load_observations(parse_csv_lines(jobs.raw_lines(spark, str(path)))).collect())
    assert got == want
