"""Column expressions: parsers, text cleanup, keys and calendar attributes."""

from starling.functions.calendar import calendar_columns
from starling.functions.keys import member_key
from starling.functions.parsing import (
    parse_day_first_date,
    parse_decimal,
    parse_int,
    parse_money,
    parse_percent,
)
from starling.functions.text import fill_unknown, is_missing, name_fold

__all__ = [
    "calendar_columns",
    "fill_unknown",
    "is_missing",
    "member_key",
    "name_fold",
    "parse_day_first_date",
    "parse_decimal",
    "parse_int",
    "parse_money",
    "parse_percent",
]
