"""Type 2 slowly changing dimensions: first load, change detection, merge and history checks.

A dimension holds versions of members: a hashed key, the business name, the
tracked attributes and a validity interval ``[Valid_From, Valid_Until)``; a
NULL ``Valid_Until`` marks the open (current) version. Merges never delete:
they close the current version of a changed member and open a new one.

Everything here is keyed aggregation or an equi-join on the member key, so a
member with very many incoming rows is reduced map-side before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starling.functions import member_key
from starling.operators.joins import resolve_versions
from starling.schema import DimensionSpec

ACTIONS = ("new", "unchanged", "changed", "late")


def one_row_per_key(clean: DataFrame, spec: DimensionSpec) -> DataFrame:
    """One row per business name: the earliest order, ties broken by the tracked attributes.

    ``min`` over a struct compares field by field (strings by code point), and
    as an aggregate it runs partially on each task before the shuffle, so a
    name holding a large share of all rows never lands in one task whole.
    """
    pick = F.min(F.struct(F.col(spec.date), *[F.col(c) for c in spec.tracked])).alias("_pick")
    return clean.groupBy(spec.name).agg(pick).select(
        spec.name, *[F.col(f"_pick.{c}").alias(c) for c in spec.tracked], F.col(f"_pick.{spec.date}").alias(spec.date)
    )


def incoming_members(clean: DataFrame, spec: DimensionSpec) -> DataFrame:
    """The chosen row per name with its member key: the input of a first load or a merge."""
    chosen = one_row_per_key(clean, spec)
    return chosen.select(member_key(spec.name).alias(spec.key), *chosen.columns)


def scd2_init(incoming: DataFrame, spec: DimensionSpec) -> DataFrame:
    """First load: one open version per chosen row, valid from its order date."""
    return incoming.select(
        member_key(spec.name).alias(spec.key) if spec.key not in incoming.columns else F.col(spec.key),
        spec.name,
        *spec.tracked,
        F.col(spec.date).alias("Valid_From"),
        F.lit(None).cast("date").alias("Valid_Until"),
    )


def current_versions(dim: DataFrame) -> DataFrame:
    """The open versions (NULL ``Valid_Until``), repeats kept."""
    return dim.filter(F.col("Valid_Until").isNull())


def versions_as_of(dim: DataFrame, as_of: Column) -> DataFrame:
    """Versions in force on a date: ``Valid_From <= as_of < Valid_Until``, NULL end unbounded."""
    vu = F.col("Valid_Until")
    return dim.filter((F.col("Valid_From") <= as_of) & (vu.isNull() | (as_of < vu)))


def _same(left_prefix: str, right_prefix: str, cols: tuple[str, ...]) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(f"{left_prefix}{c}").eqNullSafe(F.col(f"{right_prefix}{c}"))
    return cond


def with_current(incoming: DataFrame, dim: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Incoming members with their current version ``cur``: its Valid_From, tracked attributes and name, or NULL.

    It is the open version with the greatest ``Valid_From``. Among several, one with the
    incoming attributes counts, else the one with the greatest attributes.
    """
    prefix = "_open_"
    stored = current_versions(dim).select(*[F.col(c).alias(prefix + c) for c in (spec.key, "Valid_From", *spec.tracked, spec.name)])
    found = incoming.join(stored, F.col(spec.key) == F.col(prefix + spec.key), "left")
    fields = [F.col(prefix + c).alias(c) for c in (*spec.tracked, spec.name)]
    version = F.struct(F.col(f"{prefix}Valid_From").alias("Valid_From"), _same("", prefix, spec.tracked).alias("_same"), *fields)
    best = F.max(F.when(F.col(prefix + spec.key).isNotNull(), version)).alias("cur")
    return found.groupBy(*incoming.columns).agg(best)


def classify_changes(dim: DataFrame, incoming: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Attach the merge action of every incoming member.

    ``new``: no open version; ``unchanged``: tracked attributes equal the current
    version's (NULL-safe, exact text); ``changed``: they differ and the incoming
    date is not before the current ``Valid_From``; ``late``: they differ but the
    incoming date is earlier, so history is left alone.
    Output: the incoming columns, ``cur`` (struct or NULL) and ``action``.
    """
    joined = with_current(incoming, dim, spec)
    same = F.lit(True)
    for c in spec.tracked:
        same = same & F.col(c).eqNullSafe(F.col(f"cur.{c}"))
    action = (
        F.when(F.col("cur").isNull(), F.lit("new"))
        .when(same, F.lit("unchanged"))
        .when(F.col(spec.date) >= F.col("cur.Valid_From"), F.lit("changed"))
        .otherwise(F.lit("late"))
    )
    return joined.withColumn("action", action)


def scd2_merge(
    dim: DataFrame, incoming: DataFrame, spec: DimensionSpec, classified: DataFrame | None = None
) -> DataFrame:
    """Merge one batch (one chosen row per member) into stored history; returns the full new dimension.

    Changed members close their current version at the incoming date and open
    a new version from that date; new members open a version; unchanged, late
    and absent members, and every other stored row, stay exactly as stored.
    ``classified`` may pass the output of :func:`classify_changes` when the
    caller also reports on it, so the classification runs once.
    """
    if classified is None:
        classified = classify_changes(dim, incoming, spec)
    closes = classified.filter(F.col("action") == "changed").select(
        spec.key,
        F.col("cur.Valid_From").alias("_c_from"),
        *[F.col(f"cur.{c}").alias(f"_c_{c}") for c in (*spec.tracked, spec.name)],
        F.col(spec.date).alias("_close_at"),
    )
    stored = dim.select(*spec.columns).join(closes, spec.key, "left")
    is_current = (
        F.col("_close_at").isNotNull()
        & F.col("Valid_Until").isNull()
        & (F.col("Valid_From") == F.col("_c_from"))
        & _same("", "_c_", (*spec.tracked, spec.name))
    )
    kept = stored.select(
        *[F.col(c) for c in spec.columns if c != "Valid_Until"],
        F.when(is_current, F.col("_close_at")).otherwise(F.col("Valid_Until")).alias("Valid_Until"),
    )
    inserts = classified.filter(F.col("action").isin("new", "changed")).select(
        spec.key,
        spec.name,
        *spec.tracked,
        F.col(spec.date).alias("Valid_From"),
        F.lit(None).cast("date").alias("Valid_Until"),
    )
    return kept.select(*spec.columns).unionByName(inserts)


def scd2_summary(classified: DataFrame) -> DataFrame:
    """Keys per merge action with versions inserted and closed; all four actions present."""
    spark = classified.sparkSession
    actions = spark.createDataFrame([(a,) for a in ACTIONS], "action string")
    counts = classified.groupBy("action").agg(F.count("*").alias("keys"))
    keys = F.coalesce(F.col("keys"), F.lit(0)).cast("bigint")
    return actions.join(counts, "action", "left").select(
        "action",
        keys.alias("keys"),
        F.when(F.col("action").isin("new", "changed"), keys).otherwise(F.lit(0)).cast("bigint").alias("rows_inserted"),
        F.when(F.col("action") == "changed", keys).otherwise(F.lit(0)).cast("bigint").alias("rows_closed"),
    )


def late_changes(classified: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Incoming changes dated before the current version began, with the names of the differing columns."""
    changed = F.array_compact(
        F.array(*[F.when(~F.col(c).eqNullSafe(F.col(f"cur.{c}")), F.lit(c)) for c in spec.tracked])
    )
    return classified.filter(F.col("action") == "late").select(
        spec.key,
        spec.name,
        spec.date,
        F.col("cur.Valid_From").alias("current_valid_from"),
        changed.alias("changed_columns"),
    )


def change_frequency(classified: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Per tracked attribute: incoming members whose value differs from their current version.

    Counted over members that have a current version (``changed`` and
    ``late`` members); ``members`` is that number, so the share of members
    changing an attribute is ``changed_members / members``.
    """
    matched = classified.filter(F.col("cur").isNotNull())
    aggs = [F.count("*").alias("_members")] + [
        F.count_if(~F.col(c).eqNullSafe(F.col(f"cur.{c}"))).alias(f"_d{i}") for i, c in enumerate(spec.tracked)
    ]
    wide = matched.agg(*aggs)
    parts = ", ".join(f"'{c}', _d{i}" for i, c in enumerate(spec.tracked))
    return wide.selectExpr(f"stack({len(spec.tracked)}, {parts}) as (attribute, changed_members)", "_members").select(
        "attribute", F.col("changed_members").cast("bigint"), F.col("_members").cast("bigint").alias("members")
    )


def detect_changes(dim: DataFrame, incoming: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Incoming members whose tracked attributes differ from at least one open version.

    ``current_valid_from`` is the greatest ``Valid_From`` among the differing
    open versions. Members without an open version are not reported.
    """
    open_rows = current_versions(dim).select(
        spec.key, F.col("Valid_From").alias("_o_from"), *[F.col(c).alias(f"_o_{c}") for c in spec.tracked]
    )
    differs = ~_same("", "_o_", spec.tracked)
    return (
        incoming.join(open_rows, spec.key, "inner")
        .filter(differs)
        .groupBy(spec.key, spec.name, *spec.tracked, spec.date)
        .agg(F.max("_o_from").alias("current_valid_from"))
    )


def history_problems(dim: DataFrame, spec: DimensionSpec) -> DataFrame:
    """One row per stored version and broken invariant it shows.

    Problems: ``multiple_open`` (its key has several open rows), ``inverted``
    (ends before it starts), ``empty`` (ends where it starts), ``overlap`` (its
    non-empty half-open interval meets another non-empty row of the key),
    ``key_mismatch`` (key is not the MD5 of the name) and ``repeated`` (another
    row is equal in every column). Counts come from keyed aggregates joined
    back; the overlap test sorts each key's versions and compares neighbours
    instead of pairing every version with every other.
    """
    from pyspark.sql import Window

    cols = list(spec.columns)
    base = dim.select(*cols)
    vf, vu = F.col("Valid_From"), F.col("Valid_Until")

    open_counts = (
        current_versions(base).groupBy(spec.key).agg(F.count("*").alias("_open")).filter(F.col("_open") > 1)
    )
    multiple_open = current_versions(base).join(open_counts.select(spec.key), spec.key, "left_semi")

    copies = base.groupBy(*cols).agg(F.count("*").alias("_copies")).filter(F.col("_copies") > 1)
    join_cond = [base[c].eqNullSafe(copies[c]) for c in cols]
    repeated = base.join(copies, join_cond, "left_semi")

    # Non-empty half-open intervals; a NULL end is unbounded.
    valid = base.filter(vu.isNull() | (vu > vf))
    far = F.lit("9999-12-31").cast("date")
    end = F.coalesce(vu, far)
    w = Window.partitionBy(spec.key).orderBy(vf, end)
    prev_max_end = F.max(end).over(w.rowsBetween(Window.unboundedPreceding, -1))
    next_start = F.lead(vf).over(w)
    overlap = (
        valid.withColumn("_prev_end", prev_max_end)
        .withColumn("_next_start", next_start)
        .filter(
            (F.col("_prev_end").isNotNull() & (F.col("_prev_end") > vf))
            | (F.col("_next_start").isNotNull() & (F.col("_next_start") < end))
        )
        .select(*cols)
    )

    out_cols = [spec.key, spec.name, "Valid_From", "Valid_Until"]
    parts = [
        multiple_open.select(*out_cols, F.lit("multiple_open").alias("problem")),
        base.filter(vu < vf).select(*out_cols, F.lit("inverted").alias("problem")),
        base.filter(vu == vf).select(*out_cols, F.lit("empty").alias("problem")),
        overlap.select(*out_cols, F.lit("overlap").alias("problem")),
        base.filter(F.col(spec.key) != member_key(spec.name)).select(*out_cols, F.lit("key_mismatch").alias("problem")),
        repeated.select(*out_cols, F.lit("repeated").alias("problem")),
    ]
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result


def batch_events(clean_by_batch: DataFrame, spec: DimensionSpec, batch_order: str) -> DataFrame:
    """Chosen row per (batch, name) for a replay: earliest order, ties by tracked attributes, with its key.

    ``clean_by_batch`` holds clean rows tagged with an orderable ``batch_order``
    column; the choice is a keyed ``min`` (partial per task), so repeats and
    a member's many lines collapse before the shuffle.
    """
    pick = F.min(F.struct(F.col(spec.date), *[F.col(c) for c in spec.tracked])).alias("_pick")
    chosen = clean_by_batch.groupBy(batch_order, spec.name).agg(pick)
    return chosen.select(
        member_key(spec.name).alias(spec.key),
        spec.name,
        batch_order,
        F.col(f"_pick.{spec.date}").alias(spec.date),
        *[F.col(f"_pick.{c}").alias(c) for c in spec.tracked],
    )


def _attr_fields(spec: DimensionSpec) -> list[str]:
    return [f"a{i}" for i in range(len(spec.tracked))]


def _version_type(spec: DimensionSpec, closed: bool = False) -> str:
    attributes = ", ".join(f"{x}: string" for x in _attr_fields(spec))
    return f"struct<f: date, {attributes}, n: string, m: bigint{', u: date' if closed else ''}>"


def open_state(dim: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Per member, its ``open`` versions as structs, equal ones once with their number: what a replay starts from."""
    columns = ("Valid_From", *spec.tracked, spec.name)
    names = ("f", *_attr_fields(spec), "n")
    distinct = current_versions(dim).groupBy(spec.key, *columns).agg(F.count("*").alias("m"))
    version = F.struct(*[F.col(c).alias(x) for c, x in zip(columns, names)], "m")
    return distinct.groupBy(spec.key).agg(F.collect_list(version).alias("open"))


def fold_batches(state: DataFrame, events: DataFrame, spec: DimensionSpec, batch_order: str) -> DataFrame:
    """Apply the batches of each member one after another, as repeated :func:`scd2_merge` calls would.

    ``state`` is that of :func:`open_state`, ``events`` has the chosen row of each member and
    batch (see :func:`batch_events`) with a flag ``more``. Merges of different members never
    interact and closed versions never change, so all that is needed of a member is its open
    versions. Returns per member the ``open`` versions afterwards, those ``closed`` on the way,
    the merge action of every batch in ``actions`` and whether any event has ``more``. The events
    of one member meet in one row, so callers bound their number.
    """
    a = _attr_fields(spec)
    event = F.struct(
        F.col(batch_order).alias("o"),
        F.col(spec.date).alias("d"),
        *[F.col(c).alias(x) for c, x in zip(spec.tracked, a)],
        F.col(spec.name).alias("n"),
    )
    gathered = events.groupBy(spec.key).agg(F.array_sort(F.collect_list(event)).alias("events"), F.max("more").alias("more"))
    order_type = events.schema[batch_order].dataType.simpleString()
    nothing = f"cast(array() AS array<{_version_type(spec)}>)"

    def version(source: str, start: str, copies: str, end: str = "") -> str:
        attributes = ", ".join(f"'{x}', {source}.{x}" for x in a)
        return f"named_struct('f', {start}, {attributes}, 'n', {source}.n, 'm', {copies}{end})"

    def after(action: str, still_open: str = "st.open", closed: str = "st.closed") -> str:
        did = f"array_append(st.actions, named_struct('o', e.o, 'action', '{action}'))"
        return f"named_struct('open', {still_open}, 'closed', {closed}, 'actions', {did})"

    current = "array_max(st.open)"
    # Of several open versions with the greatest start, one with the incoming attributes is the current one.
    same = f"exists(st.open, x -> x.f = {current}.f AND " + " AND ".join(f"(x.{c} <=> e.{c})" for c in a) + ")"
    opened = version("e", "e.d", "1L")
    closed = version(current, f"{current}.f", f"{current}.m", ", 'u', e.d")
    changed = after(
        "changed", f"array_append(array_remove(st.open, {current}), {opened})", f"array_append(st.closed, {closed})"
    )
    fold = f"""
    aggregate(
      coalesce(events, array()),
      named_struct(
        'open', coalesce(open, {nothing}),
        'closed', cast(array() AS array<{_version_type(spec, True)}>),
        'actions', cast(array() AS array<struct<o: {order_type}, action: string>>)),
      (st, e) -> CASE
        WHEN size(st.open) = 0 THEN {after("new", f"array({opened})")}
        WHEN {same} THEN {after("unchanged")}
        WHEN e.d >= {current}.f THEN {changed}
        ELSE {after("late")}
      END)
    """
    joined = state.join(gathered, spec.key, "full_outer")
    folded = joined.select(spec.key, F.coalesce("more", F.lit(False)).alias("more"), F.expr(fold).alias("st"))
    return folded.select(spec.key, "more", "st.*")


def folded_versions(folded: DataFrame, spec: DimensionSpec, versions: str) -> DataFrame:
    """Dimension rows of the ``open`` or ``closed`` versions of :func:`fold_batches`."""
    each = folded.select(spec.key, F.explode(versions).alias("v")).select(spec.key, "v.*")
    copies = each.select("*", F.explode(F.sequence(F.lit(1).cast("bigint"), F.col("m"))))
    end = F.col("u") if versions == "closed" else F.lit(None).cast("date")
    tracked = [F.col(x).alias(c) for c, x in zip(spec.tracked, _attr_fields(spec))]
    return copies.select(spec.key, F.col("n").alias(spec.name), *tracked, F.col("f").alias("Valid_From"), end.alias("Valid_Until"))


def versions_from_days(states: DataFrame, spec: DimensionSpec, day: str) -> DataFrame:
    """Versions of members whose attributes are known at certain days.

    ``states`` has one row per business name and ``day``: the tracked attributes from that
    day on, in a struct ``state`` that is NULL where none apply. Days that change nothing
    are passed over, so neighbouring versions differ and a NULL state leaves a gap.
    """
    by_member = Window.partitionBy(spec.name).orderBy(day)
    changes = states.withColumn("_before", F.lag("state").over(by_member)).where(
        ~F.col("state").eqNullSafe(F.col("_before"))
    )
    return (
        changes.withColumn("Valid_Until", F.lead(day).over(by_member))
        .where(F.col("state").isNotNull())
        .select(
            member_key(spec.name).alias(spec.key),
            spec.name,
            *[F.col(f"state.{c}").alias(c) for c in spec.tracked],
            F.col(day).alias("Valid_From"),
            "Valid_Until",
        )
    )


def full_history(clean: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Every change that the sales show: a version starts on each order date with other attributes than the one before.

    Where a member's rows of one day disagree, the smallest tracked values count.
    """
    state = F.min(F.struct(*[F.col(c) for c in spec.tracked])).alias("state")
    return versions_from_days(clean.groupBy(spec.name, spec.date).agg(state), spec, spec.date)


def repair_history(dim: DataFrame, spec: DimensionSpec) -> DataFrame:
    """History without repeats, empty, inverted or overlapping versions that answers every lookup as before.

    On each day the version with the greatest ``Valid_From`` counts, then the greatest
    tracked values. That can only change where a version begins or ends, so only those days
    are looked up.
    """
    versions = dim.select(spec.name, *spec.tracked, "Valid_From", "Valid_Until").distinct()
    days = versions.select(spec.name, F.explode(F.array("Valid_From", "Valid_Until")).alias("day"))
    days = days.where(F.col("day").isNotNull()).distinct()
    found = resolve_versions(days, versions, spec.name, "day", spec.tracked, latest_only=True)
    state = F.struct(*[F.col(f"_r_{c}").alias(c) for c in spec.tracked]).alias("state")
    return versions_from_days(days.join(found.select(spec.name, "day", state), [spec.name, "day"], "left"), spec, "day")


def merge_late_changes(dim: DataFrame, clean: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Stored history corrected by sales at the dates on which they happened, however late they arrived.

    A sale's attributes hold from its order date until the next day on which anything is known of the
    member: another sale, or a stored version that begins, changes or ends. So a late sale changes
    nothing before its date and nothing from the next known day on. Where a member's rows of one day
    disagree, the smallest tracked values count. The order of deliveries doesn't matter, and merging the
    same sales again changes nothing. Stored history may overlap; see :func:`repair_history`.
    """
    stored = repair_history(dim, spec)
    attributes = F.struct(*[F.col(c) for c in spec.tracked])
    none = F.lit(None).cast(T.StructType([T.StructField(c, T.StringType()) for c in spec.tracked]))

    def known(rows: DataFrame, day: str, precedence: int, state: Column) -> DataFrame:
        return rows.select(spec.name, F.col(day).alias("day"), F.lit(precedence).alias("precedence"), state.alias("state"))

    days = (
        known(clean, spec.date, 0, attributes)
        .unionByName(known(stored, "Valid_From", 1, attributes))
        .unionByName(known(stored.where(F.col("Valid_Until").isNotNull()), "Valid_Until", 2, none))
    )
    first = F.min(F.struct("precedence", "state")).getField("state").alias("state")
    return versions_from_days(days.groupBy(spec.name, "day").agg(first), spec, "day")
