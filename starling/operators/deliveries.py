"""Attaching delivery attributes (arrival time, file name, header) to landed lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Most deliveries whose manifest rows are broadcast to the lines; a larger manifest is joined by shuffle.
BROADCAST_DELIVERY_LIMIT = 2_000_000


def attach_deliveries(lines: DataFrame, manifest: DataFrame, how: str = "left", key: str = "delivery_id") -> DataFrame:
    """Join lines to manifest columns on ``key`` (a delivery id).

    The manifest has one row per delivery, far fewer than lines. It is
    broadcast after its row count is checked against
    ``BROADCAST_DELIVERY_LIMIT``, so a delivery holding a large share of all
    lines never concentrates in one shuffle task; beyond the bound the join is
    a regular shuffle join that adaptive execution can split.
    """
    side = F.broadcast(manifest) if manifest.count() <= BROADCAST_DELIVERY_LIMIT else manifest
    return lines.join(side, key, how)


def delivery_month() -> Column:
    """First day of the UTC month in which a delivery arrived."""
    return F.trunc(F.to_utc_timestamp("delivered_at", F.current_timezone()), "month").alias("delivery_month")


def latest_copies(landing: DataFrame, by: str = "file_name") -> DataFrame:
    """The last delivery of each file, or of each value of another column of the manifest."""
    last = F.max(F.struct("delivered_at", "delivery_id")).getField("delivery_id").alias("delivery_id")
    return landing.join(landing.groupBy(by).agg(last).select("delivery_id"), "delivery_id", "left_semi")
