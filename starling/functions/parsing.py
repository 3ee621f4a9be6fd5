"""Column expressions that turn raw sales text into typed values.

Every parser returns NULL for text it cannot read; none of them raises, so a
bad value never fails a job. All are built-in Spark expressions and stay
inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from starling.schema import DAY_FIRST_FORMAT

# Patterns end with \z, not $, which would also match before a trailing line break.
# Optional sign, digits with an optional decimal point (or a point and digits), optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\z"
# Optional sign, digits, optionally a point and more digits; group 1 is the integer part.
INTEGER_PATTERN = r"^([+-]?[0-9]+)([.][0-9]*)?\z"
# Exactly two-digit day, two-digit month and four-digit year.
DAY_FIRST_PATTERN = r"^[0-9]{2}-[0-9]{2}-[0-9]{4}\z"
NAN_TEXT = "NaN"


def _as_column(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_decimal(text: Column | str) -> Column:
    """Read trimmed decimal text as the nearest double; ``NaN`` gives NaN, anything else NULL."""
    s = F.trim(_as_column(text))
    return F.when(s == NAN_TEXT, F.lit(float("nan"))).when(
        s.rlike(DECIMAL_PATTERN), s.try_cast("double")
    )


def parse_money(text: Column | str) -> Column:
    """Money text such as ``$1,011.52`` or ``-$5.00`` as a double: drop every ``$`` and ``,``, then read."""
    return parse_decimal(F.translate(_as_column(text), "$,", ""))


def parse_percent(text: Column | str) -> Column:
    """Percent text such as ``9%`` as a fraction: drop every ``%``, read, and always divide by 100."""
    return parse_decimal(F.translate(_as_column(text), "%", "")) / F.lit(100.0)


def parse_int(text: Column | str) -> Column:
    """Integer text as a 32-bit int, truncating a decimal part (``12.5`` gives 12); overflow gives NULL."""
    s = F.trim(_as_column(text))
    whole = F.regexp_extract(s, INTEGER_PATTERN, 1)
    return F.when(s.rlike(INTEGER_PATTERN), whole.try_cast("int"))


def parse_day_first_date(text: Column | str) -> Column:
    """Strict ``dd-MM-yyyy`` text as a date; other layouts and impossible dates give NULL."""
    s = _as_column(text)
    return F.when(s.rlike(DAY_FIRST_PATTERN), F.try_to_date(s, DAY_FIRST_FORMAT))
