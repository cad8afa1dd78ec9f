"""Column-level functions: pure Spark expressions, no Python UDFs."""

from panelmill.functions.numeric import parse_decimal, parse_count, parse_value, is_unparsable
from panelmill.functions.periods import (
    month_to_quarter,
    quarter_label,
    compact_quarter_label,
    year_month_to_quarter,
    quarter_end,
    quarter_ordinal,
)
from panelmill.functions.text import decode_codes, split_tool_name, significance_stars

__all__ = [
    "parse_decimal",
    "parse_count",
    "parse_value",
    "is_unparsable",
    "month_to_quarter",
    "quarter_label",
    "compact_quarter_label",
    "year_month_to_quarter",
    "quarter_end",
    "quarter_ordinal",
    "split_tool_name",
    "decode_codes",
    "significance_stars",
]
