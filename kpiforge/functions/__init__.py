"""Column-level helpers shared by the operators."""

from kpiforge.functions.scalars import (
    key_to_date,
    parse_plain_number,
    parse_whole_number,
    ratio_or,
    required_date,
    round_half_away,
    utc_date,
)

__all__ = [
    "key_to_date",
    "parse_plain_number",
    "parse_whole_number",
    "ratio_or",
    "required_date",
    "round_half_away",
    "utc_date",
]
