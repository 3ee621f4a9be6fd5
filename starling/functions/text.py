"""Text cleanup expressions for descriptive columns and business names."""

from __future__ import annotations

import sys
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

from starling.schema import NULL_TOKENS, UNKNOWN


def is_missing(c: Column) -> Column:
    """True when the value is NULL or, trimmed of spaces and lower-cased, empty or a null token."""
    return c.isNull() | F.lower(F.trim(c)).isin("", *NULL_TOKENS)


def fill_unknown(c: Column | str) -> Column:
    """Replace a missing value by ``Unknown``; every other value stays exactly as it is (untrimmed)."""
    col = F.col(c) if isinstance(c, str) else c
    return F.when(is_missing(col), F.lit(UNKNOWN)).otherwise(col)


@cache
def _simple_folds() -> tuple[str, str]:
    """Characters that Unicode's simple case folding changes, and what each becomes."""
    folds = {}
    for c in map(chr, range(sys.maxunicode + 1)):
        # Where full folding gives several characters, simple folding gives the lower-case one, if that is single.
        fold = next((f for f in (c.casefold(), c.lower()) if len(f) == 1), c)
        if fold != c:
            folds[c] = fold
    return "".join(folds), "".join(folds.values())


def name_fold(c: Column | str) -> Column:
    """Case- and space-insensitive form of a name: white-space runs collapsed, ends trimmed, simple Unicode case folding."""
    col = F.col(c) if isinstance(c, str) else c
    return F.trim(F.regexp_replace(F.translate(col, *_simple_folds()), r"\s+", " "))
