"""Surrogate keys of dimension members."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def member_key(name: Column | str) -> Column:
    """Lower-case hex MD5 of the UTF-8 bytes of a business name; every version of a member shares it."""
    col = F.col(name) if isinstance(name, str) else name
    return F.md5(F.coalesce(col, F.lit("")))


def row_digest(schema: T.StructType) -> Column:
    """Digest of the values of a row: equal for rows that are equal in all columns of ``schema``, and only for those."""
    # Adding zero makes a negative zero a positive one, as comparisons do.
    values = [(F.col(f.name) + 0.0).alias(f.name) if f.dataType == T.DoubleType() else F.col(f.name) for f in schema.fields]
    return F.unhex(F.sha2(F.to_json(F.struct(*values)), 256))
