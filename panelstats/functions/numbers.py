"""The value number rule.

A value text is a number when, after stripping leading and trailing characters up
to U+0020 (spaces, tabs, carriage returns and other control characters), what
remains is a plain decimal: an optional sign, digits with an optional point and
fraction or a point and digits, and an optional exponent. Its double must be
finite. Anything else (null, empty, words, NaN, Infinity, grouped digits such as
``1,234.50``, percent signs, hexadecimal or type suffixes) is not a number.

Everything here is a built-in Spark expression, so it stays inside generated code.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_EDGE_CONTROLS = r"^[\x00-\x20]+|[\x00-\x20]+$"
_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
_NON_FINITE_WORD = r"^(?i)[+-]?(nan|inf|infinity)\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_controls(text) -> Column:
    """Remove leading and trailing characters with code points up to U+0020."""
    return F.regexp_replace(_col(text), _EDGE_CONTROLS, "")


def is_decimal_text(text) -> Column:
    """True when the stripped text is a plain decimal number (finite or not)."""
    return F.coalesce(strip_controls(text).rlike(_DECIMAL), F.lit(False))


def _finite_double(text) -> Column:
    parsed = strip_controls(text).try_cast("double")
    return F.when(is_decimal_text(text) & (F.abs(parsed) < F.lit(float("inf"))), parsed)


def parse_value(text, on_bad: str = "zero") -> Column:
    """The double of a value text under the number rule.

    ``on_bad="zero"`` turns every non-number into 0.0 (the default policy);
    ``on_bad="null"`` leaves it null so that the caller can drop the row.
    """
    value = _finite_double(text)
    if on_bad == "zero":
        return F.coalesce(value, F.lit(0.0))
    if on_bad == "null":
        return value
    raise ValueError(f"on_bad must be 'zero' or 'null', not {on_bad!r}")


def value_defect(text) -> Column:
    """Why a value text is not a number, or null when it is one.

    'null' for a null text, 'empty' when nothing remains after stripping,
    'not_finite' for NaN / Inf / Infinity in any case and sign or a decimal too
    large for a finite double, otherwise 'not_a_number'.
    """
    t = _col(text)
    stripped = strip_controls(t)
    return (
        F.when(t.isNull(), F.lit("null"))
        .when(F.length(stripped) == 0, F.lit("empty"))
        .when(_finite_double(t).isNotNull(), F.lit(None).cast("string"))
        .when(stripped.rlike(_NON_FINITE_WORD) | is_decimal_text(t), F.lit("not_finite"))
        .otherwise(F.lit("not_a_number"))
    )
