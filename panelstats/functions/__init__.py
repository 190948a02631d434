"""Column-level helpers shared by sources and operators."""

from panelstats.functions.keys import compose_key, compose_keys, split_key, split_keys
from panelstats.functions.numbers import (
    is_decimal_text,
    parse_value,
    strip_controls,
    value_defect,
)

__all__ = [
    "compose_key",
    "compose_keys",
    "split_key",
    "split_keys",
    "is_decimal_text",
    "parse_value",
    "strip_controls",
    "value_defect",
]
