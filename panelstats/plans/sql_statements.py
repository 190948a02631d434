"""SQL statements (DuckDB dialect) of what the jobs return, used by the tests
to check the Spark operators against a straightforward single-node formulation.

Each constant is a complete query over views named after the tables
(``indicator_rows``, ``indicator_lines``, ``indicator_series``). They sort whole
series with plain window functions, which is exactly what the Spark operators
avoid, so they are only meant for test-sized data.
"""

from __future__ import annotations

from panelstats.plans.report import (
    GDP_PER_CAPITA,
    REPORT_CODES,
    REPORT_FEATURES,
    REPORT_LABELS,
    REPORT_TARGET,
)

_STRIP = r"regexp_replace({c}, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"
_DECIMAL = r"'[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?'"


def _number(c: str) -> str:
    s = _STRIP.format(c=c)
    return (f"CASE WHEN regexp_full_match({s}, {_DECIMAL}) "
            f"AND isfinite(TRY_CAST({s} AS DOUBLE)) THEN TRY_CAST({s} AS DOUBLE) END")


def _in(codes) -> str:
    return "(" + ", ".join(f"'{c}'" for c in codes) + ")"


def _obs(codes=None, drop_bad: bool = False) -> str:
    value = _number("value") if drop_bad else f"coalesce({_number('value')}, 0.0)"
    where = "length(country_code) > 0 AND length(year) > 0"
    if codes is not None:
        where += f" AND indicator_code IN {_in(codes)}"
    if drop_bad:
        where += f" AND ({_number('value')}) IS NOT NULL"
    return (f"SELECT country_code AS entity, year AS period, indicator_code AS indicator, "
            f"{value} AS value FROM indicator_rows WHERE {where}")


def _text_obs(codes) -> str:
    value = _number("coalesce(parts[6], '')")
    return (
        "SELECT parts[2] AS entity, parts[5] AS period, parts[4] AS indicator, "
        f"coalesce({value}, 0.0) AS value "
        "FROM (SELECT string_split(line, ',') AS parts FROM indicator_lines) "
        f"WHERE len(parts) >= 4 AND parts[4] IN {_in(codes)} "
        "AND length(coalesce(parts[2], '')) > 0 AND length(coalesce(parts[5], '')) > 0"
    )


# Box plot of the CTE ``obs`` as CTEs box_r, box_q, box.
_BOX = """
box_r AS (
  SELECT indicator, value,
         row_number() OVER (PARTITION BY indicator ORDER BY value) AS rk,
         count(*) OVER (PARTITION BY indicator) AS n
  FROM obs WHERE value IS NOT NULL),
box_q AS (
  SELECT indicator, any_value(n) AS n,
    (max(CASE WHEN rk = (n + 1) // 2 THEN value END)
     + max(CASE WHEN rk = n // 2 + 1 THEN value END)) / 2 AS median,
    CASE WHEN any_value(n) >= 3 THEN
      (max(CASE WHEN rk = ((n - 1) // 2 + 1) // 2 THEN value END)
       + max(CASE WHEN rk = ((n - 1) // 2) // 2 + 1 THEN value END)) / 2 END AS q1,
    CASE WHEN any_value(n) >= 3 THEN
      (max(CASE WHEN rk = n - (n - 1) // 2 + ((n - 1) // 2 + 1) // 2 THEN value END)
       + max(CASE WHEN rk = n - (n - 1) // 2 + ((n - 1) // 2) // 2 + 1 THEN value END)) / 2
    END AS q3
  FROM box_r GROUP BY indicator),
box AS (
  SELECT indicator, n, q1, median, q3, q3 - q1 AS iqr,
         q1 - 1.5 * (q3 - q1) AS low_fence, q3 + 1.5 * (q3 - q1) AS high_fence
  FROM box_q)"""

_TRIMMED = """
trimmed AS (
  SELECT o.entity, o.period, o.indicator, o.value
  FROM obs o LEFT JOIN box b ON o.indicator = b.indicator
  WHERE b.low_fence IS NULL OR b.high_fence IS NULL
     OR o.value BETWEEN b.low_fence AND b.high_fence)"""

_STATS = """
stats AS (
  SELECT indicator, min(value) AS min_value, max(value) AS max_value, count(*) AS n,
         sum(value) AS total, avg(value) AS mean
  FROM trimmed GROUP BY indicator)"""

_MEANS = """
means AS (
  SELECT indicator, entity, count(*) AS n, avg(value) AS mean_value,
         min(value) AS min_value
  FROM {src} GROUP BY indicator, entity),
ranked AS (
  SELECT indicator, entity, mean_value,
         row_number() OVER (PARTITION BY indicator
                            ORDER BY mean_value DESC, min_value DESC, entity ASC) AS rank
  FROM means WHERE mean_value IS NOT NULL)"""


def _pairs(target: str, features=None, src: str = "trimmed") -> str:
    feat = f" AND f.indicator IN {_in(features)}" if features is not None else ""
    return f"""
pairs AS (
  SELECT f.indicator, f.entity, f.period, f.value AS x, t.value AS y
  FROM {src} f JOIN {src} t ON f.entity = t.entity AND f.period = t.period
  WHERE t.indicator = '{target}' AND f.indicator <> '{target}'{feat})"""


def _corr(target: str) -> str:
    return f"""
corr AS (
  SELECT p.indicator, count(*) AS n_pairs,
    sum((p.x - sf.mean) * (p.y - st.mean))
      / nullif(sqrt(sum((p.x - sf.mean) ^ 2)) * sqrt(sum((p.y - st.mean) ^ 2)), 0) AS corr,
    CASE WHEN min(p.x) < max(p.x) AND min(p.y) < max(p.y) THEN
      greatest(-1.0, least(1.0, covar_pop(p.x, p.y) / (stddev_pop(p.x) * stddev_pop(p.y))))
    END AS pearson
  FROM pairs p JOIN stats sf ON sf.indicator = p.indicator
  JOIN stats st ON st.indicator = '{target}'
  GROUP BY p.indicator)"""


def _labels(labels: dict) -> str:
    rows = ", ".join(f"('{k}', '{v}')" for k, v in labels.items())
    return f"\nlabels(indicator, label) AS (VALUES {rows})"


_REPORT_SELECT = """
SELECT s.indicator, l.label, s.min_value, b.low_fence, b.q1, b.median, b.q3,
       b.high_fence, s.max_value, s.n, s.total, s.mean, c.corr
FROM stats s LEFT JOIN box b ON b.indicator = s.indicator
LEFT JOIN corr c ON c.indicator = s.indicator
LEFT JOIN labels l ON l.indicator = s.indicator"""


def _report(obs_sql: str) -> str:
    return ("WITH obs AS (" + obs_sql + ")," + _BOX + "," + _TRIMMED + "," + _STATS + ","
            + _pairs(REPORT_TARGET, REPORT_FEATURES) + "," + _corr(REPORT_TARGET) + ","
            + _labels(REPORT_LABELS) + _REPORT_SELECT)


def _scaled_obs(obs_sql: str) -> str:
    return f"""raw AS ({obs_sql}),
ext AS (SELECT indicator, min(value) AS mn, max(value) AS mx FROM raw GROUP BY indicator),
obs AS (
  SELECT r.entity, r.period, r.indicator,
         CASE WHEN e.mx > e.mn THEN (r.value - e.mn) / (e.mx - e.mn) END AS value
  FROM raw r JOIN ext e ON e.indicator = r.indicator)"""


def _top(src: str, k: int | None = 10) -> str:
    limit = f" WHERE rank <= {k}" if k is not None else ""
    return "," + _MEANS.format(src=src) + (
        f"\nSELECT indicator, CAST(rank AS BIGINT) AS rank, entity, mean_value FROM ranked{limit}")


def _scatter(obs_sql: str) -> str:
    return (f"WITH obs AS ({obs_sql})\n"
            "SELECT t.entity || t.period AS key, t.value AS y, g.value AS x\n"
            "FROM obs t JOIN obs g ON t.entity = g.entity AND t.period = g.period\n"
            f"WHERE t.indicator = '{REPORT_TARGET}' AND g.indicator = '{GDP_PER_CAPITA}'")


# ------------------------------------------------------------------ constants

OBSERVATIONS = _obs()

PROJECT_LINES = """
SELECT line_no, parts[1] AS entity_name, parts[2] AS entity, parts[3] AS indicator_name,
       parts[4] AS indicator, parts[5] AS period, parts[6] AS value_raw
FROM (SELECT line_no, string_split(line, ',') AS parts FROM indicator_lines)"""

INVALID_VALUES = f"""
SELECT country_code, indicator_code, year, value, reason FROM (
  SELECT *, CASE
    WHEN value IS NULL THEN 'null'
    WHEN length({_STRIP.format(c='value')}) = 0 THEN 'empty'
    WHEN ({_number('value')}) IS NOT NULL THEN NULL
    WHEN regexp_full_match({_STRIP.format(c='value')}, '(?i)[+-]?(nan|inf|infinity)')
      OR regexp_full_match({_STRIP.format(c='value')}, {_DECIMAL}) THEN 'not_finite'
    ELSE 'not_a_number' END AS reason
  FROM indicator_rows)
WHERE reason IS NOT NULL"""

LABEL_INDICATORS = f"""
WITH obs AS ({_obs()})
SELECT o.entity, o.period, o.indicator, o.value, s.indicator_name AS label, s.topic, s.unit
FROM obs o LEFT JOIN indicator_series s ON s.indicator_code = o.indicator"""

UNKNOWN_INDICATORS = """
WITH c AS (SELECT indicator_code AS indicator, count(*) AS n_rows
           FROM indicator_rows GROUP BY indicator_code)
SELECT indicator, 'rows_only' AS side, n_rows FROM c
WHERE NOT EXISTS (SELECT 1 FROM indicator_series s WHERE s.indicator_code = c.indicator)
UNION ALL
SELECT indicator_code, 'catalogue_only', 0 FROM indicator_series s
WHERE NOT EXISTS (SELECT 1 FROM c WHERE c.indicator = s.indicator_code)"""

SERIES_COVERAGE = f"""
WITH obs AS ({_obs()}),
k AS (SELECT DISTINCT indicator, entity, period FROM obs)
SELECT o.indicator, count(*) AS n_rows, count(DISTINCT o.entity) AS n_entities,
       count(DISTINCT o.period) AS n_periods,
       (SELECT count(*) FROM k WHERE k.indicator = o.indicator) AS n_keys,
       min(o.period) AS first_period, max(o.period) AS last_period
FROM obs o GROUP BY o.indicator"""

ENTITY_COVERAGE = f"""
WITH obs AS ({_obs()})
SELECT indicator, entity, count(*) AS n_rows, count(DISTINCT period) AS n_periods,
       min(period) AS first_period, max(period) AS last_period
FROM obs GROUP BY indicator, entity"""

DUPLICATE_KEYS = f"""
WITH obs AS ({_obs()})
SELECT indicator, entity, period, count(*) AS n_rows, count(DISTINCT value) AS n_values
FROM obs GROUP BY indicator, entity, period HAVING count(*) > 1"""

DEDUPED_OBSERVATIONS = f"SELECT DISTINCT entity, period, indicator, value FROM ({_obs()})"

VALUES_AT_RANKS = f"""
SELECT indicator,
       row_number() OVER (PARTITION BY indicator ORDER BY value) AS rank, value
FROM ({_obs()})"""

SORTED_BY_VALUE = f"""
SELECT indicator,
       row_number() OVER (PARTITION BY indicator ORDER BY value, entity, period) AS pos,
       value, entity, period
FROM ({_obs()})"""

BOX_PLOT = ("WITH obs AS (" + _obs() + ")," + _BOX
            + "\nSELECT indicator, n, q1, median, q3, iqr, low_fence, high_fence FROM box")

TRIMMED_OBSERVATIONS = ("WITH obs AS (" + _obs() + ")," + _BOX + "," + _TRIMMED
                        + "\nSELECT * FROM trimmed")

OUTLIER_ROWS = ("WITH obs AS (" + _obs() + ")," + _BOX + """
SELECT o.entity, o.period, o.indicator, o.value, b.low_fence, b.high_fence,
       CASE WHEN o.value < b.low_fence THEN 'low' ELSE 'high' END AS side
FROM obs o JOIN box b ON o.indicator = b.indicator
WHERE o.value < b.low_fence OR o.value > b.high_fence""")

TRIM_SUMMARY = ("WITH obs AS (" + _obs() + ")," + _BOX + """
SELECT o.indicator, count(*) AS n_before,
       count(*) FILTER (WHERE NOT coalesce(o.value < b.low_fence, false)
                          AND NOT coalesce(o.value > b.high_fence, false)) AS n_after,
       count(*) FILTER (WHERE o.value < b.low_fence) AS n_low,
       count(*) FILTER (WHERE o.value > b.high_fence) AS n_high
FROM obs o LEFT JOIN box b ON o.indicator = b.indicator GROUP BY o.indicator""")

MIN_MAX_SCALED = "WITH " + _scaled_obs(_obs()) + "\nSELECT * FROM obs"

TRIMMED_THEN_SCALED = ("WITH obs AS (" + _obs() + ")," + _BOX + "," + _TRIMMED + """,
ext AS (SELECT indicator, min(value) AS mn, max(value) AS mx FROM trimmed GROUP BY indicator)
SELECT t.entity, t.period, t.indicator,
       CASE WHEN e.mx > e.mn THEN (t.value - e.mn) / (e.mx - e.mn) END AS value
FROM trimmed t JOIN ext e ON e.indicator = t.indicator""")

ENTITY_MEANS = ("WITH obs AS (" + _obs() + ")," + _BOX + "," + _TRIMMED + """
SELECT indicator, entity, count(*) AS n, avg(value) AS mean_value, min(value) AS min_value
FROM trimmed GROUP BY indicator, entity""")

TOP_ENTITIES = "WITH obs AS (" + _obs() + ")," + _BOX + "," + _TRIMMED + _top("trimmed")

RANKED_ENTITIES = ("WITH obs AS (" + _obs() + ")," + _BOX + "," + _TRIMMED
                   + _top("trimmed", None))

TOP_ENTITIES_SINCE = ("WITH obs AS (" + _obs() + ")," + _BOX + "," + _TRIMMED + """,
recent AS (SELECT * FROM trimmed
           WHERE regexp_full_match(period, '[0-9]{4}') AND CAST(period AS INTEGER) >= 2005)"""
                      + _top("recent"))

ALIGNED_PAIRS = ("WITH obs AS (" + _obs(REPORT_CODES) + ")," + _BOX + "," + _TRIMMED + ","
                 + _pairs(REPORT_TARGET, REPORT_FEATURES)
                 + "\nSELECT indicator, entity, period, x, y FROM pairs")

TARGET_CORRELATIONS = ("WITH obs AS (" + _obs() + ")," + _BOX + "," + _TRIMMED + "," + _STATS
                       + "," + _pairs(REPORT_TARGET) + "," + _corr(REPORT_TARGET) + f"""
SELECT s.indicator, coalesce(c.n_pairs, 0) AS n_pairs, c.corr, c.pearson
FROM stats s LEFT JOIN corr c ON c.indicator = s.indicator
WHERE s.indicator <> '{REPORT_TARGET}'""")

PEARSON_WITH_TARGET = ("WITH obs AS (" + _obs(REPORT_CODES) + ")," + _BOX + "," + _TRIMMED + ","
                       + _STATS + "," + _pairs(REPORT_TARGET, REPORT_FEATURES) + ","
                       + _corr(REPORT_TARGET) + f"""
SELECT s.indicator, coalesce(c.n_pairs, 0) AS n_pairs, c.pearson AS corr
FROM stats s LEFT JOIN corr c ON c.indicator = s.indicator
WHERE s.indicator <> '{REPORT_TARGET}'""")

CORRELATION_MATRIX = ("WITH obs AS (" + _obs(REPORT_CODES) + ")," + _BOX + "," + _TRIMMED + """,
present AS (SELECT DISTINCT indicator FROM trimmed),
pairs AS (
  SELECT a.indicator AS indicator_a, b.indicator AS indicator_b, a.value AS x, b.value AS y
  FROM trimmed a JOIN trimmed b ON a.entity = b.entity AND a.period = b.period
  WHERE a.indicator < b.indicator),
sums AS (
  SELECT indicator_a, indicator_b, count(*) AS n_pairs,
    CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN
      greatest(-1.0, least(1.0, covar_pop(x, y) / (stddev_pop(x) * stddev_pop(y)))) END AS corr
  FROM pairs GROUP BY indicator_a, indicator_b)
SELECT a.indicator AS indicator_a, b.indicator AS indicator_b,
       coalesce(s.n_pairs, 0) AS n_pairs, s.corr
FROM present a JOIN present b ON a.indicator < b.indicator
LEFT JOIN sums s ON s.indicator_a = a.indicator AND s.indicator_b = b.indicator""")

INDICATOR_REPORT = _report(_obs(REPORT_CODES))

INDICATOR_REPORT_DROP_BAD = _report(_obs(REPORT_CODES, drop_bad=True))

TEXT_INDICATOR_REPORT = _report(_text_obs(REPORT_CODES))

NORMALIZED_REPORT = ("WITH " + _scaled_obs(_obs(REPORT_CODES)) + "," + _BOX + "," + _TRIMMED
                     + "," + _STATS + "," + _pairs(REPORT_TARGET, REPORT_FEATURES) + ","
                     + _corr(REPORT_TARGET) + "," + _labels(REPORT_LABELS) + """
SELECT s.indicator, l.label, e.mn AS min_value, b.low_fence, b.q1, b.median, b.q3,
       b.high_fence, e.mx AS max_value, s.n, s.total, s.mean, c.corr
FROM stats s JOIN ext e ON e.indicator = s.indicator
LEFT JOIN box b ON b.indicator = s.indicator
LEFT JOIN corr c ON c.indicator = s.indicator
LEFT JOIN labels l ON l.indicator = s.indicator""")

REPORT_BY_DECADE = ("WITH raw AS (" + _obs(REPORT_CODES) + "),\n" + f"""
obs AS (
  SELECT entity, period,
         indicator || '@' || CAST(CAST(period AS INTEGER) // 10 * 10 AS VARCHAR) AS indicator,
         value
  FROM raw WHERE regexp_full_match(period, '[0-9]{{4}}')),""" + _BOX + "," + _TRIMMED + ","
                    + _STATS + f""",
pairs AS (
  SELECT f.indicator, f.value AS x, t.value AS y, t.indicator AS tind
  FROM trimmed f JOIN trimmed t ON f.entity = t.entity AND f.period = t.period
  WHERE t.indicator LIKE '{REPORT_TARGET}@%' AND f.indicator NOT LIKE '{REPORT_TARGET}@%'),
corr AS (
  SELECT p.indicator,
    sum((p.x - sf.mean) * (p.y - st.mean))
      / nullif(sqrt(sum((p.x - sf.mean) ^ 2)) * sqrt(sum((p.y - st.mean) ^ 2)), 0) AS corr
  FROM pairs p JOIN stats sf ON sf.indicator = p.indicator
  JOIN stats st ON st.indicator = p.tind
  GROUP BY p.indicator),""" + _labels(REPORT_LABELS) + """
SELECT split_part(s.indicator, '@', 1) AS indicator,
       CAST(split_part(s.indicator, '@', 2) AS INTEGER) AS decade, l.label,
       s.min_value, b.low_fence, b.q1, b.median, b.q3, b.high_fence, s.max_value, s.n,
       s.total, s.mean, c.corr
FROM stats s LEFT JOIN box b ON b.indicator = s.indicator
LEFT JOIN corr c ON c.indicator = s.indicator
LEFT JOIN labels l ON l.indicator = split_part(s.indicator, '@', 1)""")

REPORT_TOP_ENTITIES = ("WITH obs AS (" + _obs(REPORT_CODES) + ")," + _BOX + "," + _TRIMMED
                       + _top("trimmed"))

TEXT_REPORT_TOP_ENTITIES = ("WITH obs AS (" + _text_obs(REPORT_CODES) + ")," + _BOX + ","
                            + _TRIMMED + _top("trimmed"))

NORMALIZED_TOP_ENTITIES = ("WITH " + _scaled_obs(_obs(REPORT_CODES)) + "," + _BOX + ","
                           + _TRIMMED + _top("trimmed"))

ALL_INDICATOR_PROFILES = ("WITH obs AS (" + _obs() + ")," + _BOX + "," + _TRIMMED + ","
                          + _STATS + """
SELECT s.indicator, c.indicator_name AS label, s.min_value, b.low_fence, b.q1, b.median,
       b.q3, b.high_fence, s.max_value, s.n, s.total, s.mean
FROM stats s LEFT JOIN box b ON b.indicator = s.indicator
LEFT JOIN indicator_series c ON c.indicator_code = s.indicator""")

SCATTER_PAIRS = _scatter(_obs([REPORT_TARGET, GDP_PER_CAPITA]))

TEXT_SCATTER_PAIRS = _scatter(_text_obs([REPORT_TARGET, GDP_PER_CAPITA]))

SPLIT_SCATTER_KEYS = ("SELECT key, CASE WHEN length(key) >= 4 THEN substring(key, 1, length(key) - 4)"
                      " ELSE '' END AS entity, CASE WHEN length(key) >= 4 THEN right(key, 4)"
                      " ELSE key END AS period, y, x FROM (" + SCATTER_PAIRS + ")")

SCATTER_LINE_FIT = ("SELECT count(*) AS n_pairs,"
                    " CASE WHEN count(*) >= 2 AND min(x) < max(x) THEN regr_slope(y, x) END AS slope,"
                    " CASE WHEN count(*) >= 2 AND min(x) < max(x) THEN regr_intercept(y, x) END"
                    " AS intercept,"
                    " CASE WHEN count(*) >= 2 AND min(x) < max(x) AND min(y) < max(y)"
                    " THEN least(1.0, corr(y, x) ^ 2) END AS r2"
                    " FROM (" + SCATTER_PAIRS + ")")

SERIES_MOMENTS = f"""
SELECT indicator, count(*) AS n, sum(value) AS total, avg(value) AS mean,
       min(value) AS min_value, max(value) AS max_value
FROM ({_obs()}) GROUP BY indicator"""
