"""Point-in-time (as-of) lookups of dimension versions.

A sale finds the version of its member that was in force on its order date.
The lookup runs in two steps:

1. the distinct (member, date) pairs of the sales are matched to versions
   with an equi-join on the member plus the validity interval as a residual
   condition (a hash or sort-merge join, never a nested loop); this side has
   at most one row per member and day, however many lines a member has;
2. the sales are equi-joined to the resolved pairs on (member, date).

Step 2 hashes on the member *and* the day, so the lines of a member holding a
large share of all sales spread over as many tasks as it has order days, and
Spark may broadcast either side when its measured size allows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starling.functions import member_key
from starling.schema import CLOSED_RULE_OPEN_END, DimensionSpec

HALF_OPEN = "half_open"
CLOSED = "closed"


def in_force(at: Column, valid_from: Column, valid_until: Column, bounds: str = HALF_OPEN) -> Column:
    """Whether a version ``[valid_from, valid_until)`` is in force at a date.

    ``half_open``: ``from <= at < until``, NULL until unbounded, so empty and
    inverted versions never match. ``closed``: ``from <= at <= coalesce(until,
    2099-12-31)``, the inclusive rule, under which a change day matches both
    the closing and the opening version.
    """
    if bounds == HALF_OPEN:
        return (valid_from <= at) & (valid_until.isNull() | (at < valid_until))
    if bounds == CLOSED:
        return (valid_from <= at) & (at <= F.coalesce(valid_until, F.lit(CLOSED_RULE_OPEN_END).cast("date")))
    raise ValueError(f"unknown bounds {bounds!r}")


def resolve_versions(
    pairs: DataFrame,
    dim: DataFrame,
    match_col: str,
    at: str,
    out: tuple[str, ...],
    bounds: str = HALF_OPEN,
    latest_only: bool = False,
) -> DataFrame:
    """Versions in force for distinct (``match_col``, ``at``) pairs.

    ``out`` names version columns to return (``Valid_From`` is always added).
    With ``latest_only`` each pair keeps only the version with the greatest
    ``Valid_From``; pairs without a version are not returned.
    """
    distinct = pairs.select(match_col, at).distinct()
    d = dim.select(
        F.col(match_col).alias("_r_match"),
        *[F.col(c).alias(f"_r_{c}") for c in out],
        F.col("Valid_From").alias("_r_Valid_From"),
        F.col("Valid_Until").alias("_r_until"),
    )
    cond = (F.col(match_col) == F.col("_r_match")) & in_force(
        F.col(at), F.col("_r_Valid_From"), F.col("_r_until"), bounds
    )
    matched = distinct.join(d, cond, "inner").drop("_r_match", "_r_until")
    if latest_only:
        w = Window.partitionBy(match_col, at).orderBy(
            F.col("_r_Valid_From").desc(), *[F.col(f"_r_{c}").desc_nulls_last() for c in out]
        )
        matched = matched.withColumn("_r_rank", F.row_number().over(w)).filter(F.col("_r_rank") == 1).drop("_r_rank")
    return matched


def point_in_time_join(
    facts: DataFrame,
    dim: DataFrame,
    spec: DimensionSpec,
    at: str = "Order_Date",
    bounds: str = HALF_OPEN,
    carry: tuple[str, ...] = (),
    prefix: str = "",
    latest_only: bool = False,
) -> DataFrame:
    """Left-join every fact row to the versions of its member in force at ``at``.

    Adds ``<prefix><key>``, ``<prefix>Valid_From`` and any ``carry`` columns of
    the version. A fact with no version in force keeps one row with NULLs; a
    fact matching several overlapping versions gets one row per version, or
    only the greatest ``Valid_From`` with ``latest_only``.
    """
    out = (spec.key, *carry)
    resolved = resolve_versions(facts, dim, spec.name, at, out, bounds, latest_only)
    renamed = resolved.select(
        spec.name,
        at,
        *[F.col(f"_r_{c}").alias(f"{prefix}{c}") for c in out],
        F.col("_r_Valid_From").alias(f"{prefix}Valid_From"),
    )
    return facts.join(renamed, [spec.name, at], "left")


def with_version_key(
    facts: DataFrame, dim: DataFrame, spec: DimensionSpec, at: str = "Order_Date", bounds: str = HALF_OPEN, latest_only: bool = False
) -> DataFrame:
    """Attach the key of the version in force, as :func:`point_in_time_join` does, without moving the facts where possible.

    A member's key is the hash of its name, so a fact can compute it. Looked up are only the distinct
    (member, date) pairs. Those that find no version, several, or one stored under another key are
    the exceptions; they are computed here and joined to the facts, which Spark broadcasts if
    they are few. ``facts`` are read for that at once, so they should be stored rather than costly to compute.
    """
    versions = dim.select(
        F.col(spec.name).alias("_v_name"), F.col(spec.key).alias("_v_key"), F.col("Valid_From").alias("_v_from"), F.col("Valid_Until").alias("_v_until")
    )
    match = (F.col(spec.name) == F.col("_v_name")) & in_force(F.col(at), F.col("_v_from"), F.col("_v_until"), bounds)
    # Ordered as resolve_versions ranks them: the latest start, then the greatest key.
    version = F.struct("_v_from", F.col("_v_key").isNotNull().alias("has_key"), F.col("_v_key").alias("key"))
    version = F.when(F.col("_v_name").isNotNull(), version)
    found = F.array_compact(F.array(F.max(version))) if latest_only else F.collect_list(version)
    pairs = facts.select(spec.name, at).distinct()
    looked_up = pairs.join(versions, match, "left").groupBy(spec.name, at).agg(found.alias("_found"))
    expected = (F.size("_found") == 1) & F.get("_found", F.lit(0)).getField("key").eqNullSafe(member_key(spec.name))
    exceptions = (
        looked_up.where(~expected)
        .select(spec.name, at, F.explode_outer("_found.key").alias("_key"), F.lit(True).alias("_exception"))
        .persist()
    )
    exceptions.count()
    computed = F.when(F.col(spec.name).isNotNull() & F.col(at).isNotNull(), member_key(spec.name))
    key = F.when(F.col("_exception"), F.col("_key")).otherwise(computed)
    return facts.join(exceptions, [spec.name, at], "left").select(*facts.columns, key.alias(spec.key))
