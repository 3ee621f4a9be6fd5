"""Column profiles of a growing table, kept as parts that can be merged.

A part holds the figures of one column over the rows of one period. Counts add up, smallest and
largest values compare, and distinct values are counted by a sketch that merges without loss of
accuracy. So a new period is profiled by itself, and earlier rows are never read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Sketch size as a power of two: a standard error of 0.8%, and exact counts while they are small.
SKETCH_BITS = 14

_FIGURES = "rows bigint, nulls bigint, sketch binary, min_number bigint, max_number bigint, min_text string, max_text string"


def parts_schema(period: str) -> T.StructType:
    """Schema of the parts: period, column name and figures."""
    return T.StructType.fromDDL(f"{period} date, column_name string, {_FIGURES}")


def profile_parts(df: DataFrame, period: str) -> DataFrame:
    """One part per period and column of ``df``, in one pass; columns must be text or whole numbers.

    Values are hashed before they are sketched, because a sketch ignores empty text.
    """
    columns = [f for f in df.schema.fields if f.name != period]
    figures = [F.count("*").alias("rows")]
    for i, f in enumerate(columns):
        c = F.col(f"`{f.name}`")
        figures += [
            F.count_if(c.isNull()).alias(f"nulls{i}"),
            F.hll_sketch_agg(F.when(c.isNotNull(), F.xxhash64(c)), SKETCH_BITS).alias(f"sketch{i}"),
            F.min(c).alias(f"min{i}"),
            F.max(c).alias(f"max{i}"),
        ]

    def part(i: int, f: T.StructField):
        is_text = isinstance(f.dataType, T.StringType)
        none = {"number": F.lit(None).cast("bigint"), "text": F.lit(None).cast("string")}
        kind = "text" if is_text else "number"
        found = {
            f"{end}_{k}": F.col(f"{end}{i}").cast("string" if is_text else "bigint") if k == kind else none[k]
            for k in ("number", "text")
            for end in ("min", "max")
        }
        return F.struct(
            F.lit(f.name).alias("column_name"),
            "rows",
            F.col(f"nulls{i}").alias("nulls"),
            F.col(f"sketch{i}").alias("sketch"),
            *[value.alias(name) for name, value in found.items()],
        )

    wide = df.groupBy(period).agg(*figures)
    parts = wide.select(period, F.explode(F.array(*[part(i, f) for i, f in enumerate(columns)])).alias("part"))
    return parts.select(period, "part.*")


def profile_history(parts: DataFrame, period: str) -> DataFrame:
    """Per period and column, the profile of all rows up to the end of that period.

    The window runs over parts, of which there is one per period and column, never over rows of the table.
    """
    so_far = Window.partitionBy("column_name").orderBy(period).rowsBetween(Window.unboundedPreceding, Window.currentRow)

    def value(end: str, pick):
        number, text = (pick(f"{end}_{kind}").over(so_far) for kind in ("number", "text"))
        return F.coalesce(number.cast("string"), text).alias(f"{end}_value")

    merged = parts.select(
        period,
        "column_name",
        F.sum("rows").over(so_far).alias("rows"),
        F.sum("nulls").over(so_far).alias("nulls"),
        F.hll_union_agg("sketch").over(so_far).alias("sketch"),
        value("min", F.min),
        value("max", F.max),
    )
    estimate = F.hll_sketch_estimate("sketch").cast("double").alias("distinct_estimate")
    return merged.select(period, "column_name", "rows", "nulls", estimate, "min_value", "max_value")
