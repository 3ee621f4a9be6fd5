"""Jobs over stored Type 2 history: lookups, merges, merge reports and history checks."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starling.functions import parse_day_first_date
from starling.operators import cleanse, history, star
from starling.operators.deliveries import attach_deliveries
from starling.operators.joins import CLOSED, HALF_OPEN, point_in_time_join as pit_join
from starling.plans import inputs
from starling.plans import sql_text as _sql
from starling.plans.cleansing import clean_sales, staged_clean_sales
from starling.plans.star import StarLocations
from starling.schema import CLEAN_SCHEMA, CUSTOMER, FACT_SCHEMA, PRODUCT, DimensionSpec
from starling.sources.tables import add_load, overwrite_partitions, table_scan, write_generation
from starling.sources.workspace import new_work_dir

log = logging.getLogger(__name__)

DEFAULT_AS_OF = "2016-06-30"
#: Batches of one member that a replay applies in one step.
EVENTS_AT_ONCE = 500


def _stored(spark: SparkSession, base_dir: str, spec: DimensionSpec) -> DataFrame:
    dim = inputs.customer_versions(spark, base_dir) if spec is CUSTOMER else inputs.product_versions(spark, base_dir)
    return dim.select(*spec.columns)


def _incoming(spark: SparkSession, base_dir: str, spec: DimensionSpec) -> DataFrame:
    return history.incoming_members(clean_sales(spark, base_dir), spec)


def current_versions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Open versions of the stored customer dimension."""
    return history.current_versions(_stored(spark, base_dir, CUSTOMER))


def customer_as_of(spark: SparkSession, base_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Stored customer versions in force on ``as_of``."""
    return history.versions_as_of(_stored(spark, base_dir, CUSTOMER), F.lit(as_of).cast("date"))


def detect_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Incoming customers whose tracked attributes differ from an open stored version."""
    return history.detect_changes(_stored(spark, base_dir, CUSTOMER), _incoming(spark, base_dir, CUSTOMER), CUSTOMER)


def _pit(spark: SparkSession, base_dir: str, bounds: str) -> DataFrame:
    clean = staged_clean_sales(spark, base_dir).select("Order_No", "Order_Date", "Customer_Name")
    joined = pit_join(clean, _stored(spark, base_dir, CUSTOMER), CUSTOMER, bounds=bounds)
    return joined.select("Order_No", "Order_Date", "Customer_Name", "Customer_Key", "Valid_From")


def point_in_time_join(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each clean sale with the stored customer version in force (half-open validity)."""
    return _pit(spark, base_dir, HALF_OPEN)


def point_in_time_join_closed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each clean sale with the stored customer versions in force under the inclusive rule."""
    return _pit(spark, base_dir, CLOSED)


def merge_and_write(
    dim: DataFrame, incoming: DataFrame, spec: DimensionSpec, location: str, classified: DataFrame | None = None
) -> DataFrame:
    """Merge a batch into a dimension, write the result as a new generation and return it read back."""
    write_generation(history.scd2_merge(dim, incoming, spec, classified), location)
    return table_scan(dim.sparkSession, location, spec.schema)


def scd2_merge(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merge all clean sales, as one batch, into the stored customer history; returns the written dimension."""
    location = new_work_dir(spark, "dim_customers")
    return merge_and_write(_stored(spark, base_dir, CUSTOMER), _incoming(spark, base_dir, CUSTOMER), CUSTOMER, location)


def scd2_product_merge(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merge all clean sales, as one batch, into the stored product history; returns the written dimension."""
    location = new_work_dir(spark, "dim_products")
    return merge_and_write(_stored(spark, base_dir, PRODUCT), _incoming(spark, base_dir, PRODUCT), PRODUCT, location)


def scd2_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Incoming customer keys per merge action, with versions inserted and closed."""
    classified = history.classify_changes(
        _stored(spark, base_dir, CUSTOMER), _incoming(spark, base_dir, CUSTOMER), CUSTOMER
    )
    return history.scd2_summary(classified)


def scd2_late_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Incoming customer changes dated before the current stored version, left unapplied."""
    classified = history.classify_changes(
        _stored(spark, base_dir, CUSTOMER), _incoming(spark, base_dir, CUSTOMER), CUSTOMER
    )
    return history.late_changes(classified, CUSTOMER)


def scd2_product_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Incoming product keys per merge action, with versions inserted and closed."""
    classified = history.classify_changes(_stored(spark, base_dir, PRODUCT), _incoming(spark, base_dir, PRODUCT), PRODUCT)
    return history.scd2_summary(classified)


def scd2_product_history_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Broken SCD2 invariants of the stored product history, one row per row and problem."""
    return history.history_problems(_stored(spark, base_dir, PRODUCT), PRODUCT)


def scd2_product_late_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Incoming product changes dated before the current stored version, left unapplied."""
    classified = history.classify_changes(_stored(spark, base_dir, PRODUCT), _incoming(spark, base_dir, PRODUCT), PRODUCT)
    return history.late_changes(classified, PRODUCT)


def customer_change_frequency(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per tracked customer attribute, incoming members whose value differs from their current stored version."""
    classified = history.classify_changes(
        _stored(spark, base_dir, CUSTOMER), _incoming(spark, base_dir, CUSTOMER), CUSTOMER
    )
    return history.change_frequency(classified, CUSTOMER)


def scd2_history_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Broken SCD2 invariants of the stored customer history, one row per row and problem."""
    return history.history_problems(_stored(spark, base_dir, CUSTOMER), CUSTOMER)


def incremental_load(
    lines: DataFrame,
    where: StarLocations,
    customers: DataFrame | None = None,
    products: DataFrame | None = None,
    received: DataFrame | None = None,
) -> dict[str, DataFrame]:
    """Apply one batch of source lines to stored history and write the star tables under ``where``.

    Both dimensions are merged and written as new generations. Stored history is what
    ``where`` holds, from a rebuild or an earlier load, unless given; the batch's new order dates extend the date
    dimension; the batch's facts, keyed to the versions in force (greatest
    ``Valid_From`` where stored history overlaps), replace only the fact
    partitions the batch touches. With ``received``, all lines so far including this batch,
    those partitions get every clean sale of their dates instead, so earlier sales stay.
    Returns the per-action merge counts.
    """
    spark = lines.sparkSession
    write_generation(cleanse.clean_sales(lines), where.clean)
    clean = table_scan(spark, where.clean, CLEAN_SCHEMA)
    if customers is None:
        customers = table_scan(spark, where.customers, CUSTOMER.schema)
    if products is None:
        products = table_scan(spark, where.products, PRODUCT.schema)
    summaries = {}
    merged = {}
    for spec, stored, location in ((CUSTOMER, customers, where.customers), (PRODUCT, products, where.products)):
        incoming = history.incoming_members(clean, spec)
        # One row per incoming member: small next to the lines, reused by the merge and its report.
        classified = history.classify_changes(stored, incoming, spec).persist()
        merged[spec.label] = merge_and_write(stored, incoming, spec, location, classified)
        summary = history.scd2_summary(classified)
        summaries[spec.label] = spark.createDataFrame(summary.collect(), summary.schema)
        classified.unpersist()
    from starling.schema import DATE_DIM_SCHEMA

    dates = table_scan(spark, where.dates, DATE_DIM_SCHEMA)
    write_generation(star.merge_date_dimension(dates, clean), where.dates)
    sales = clean
    if received is not None:
        # Lines of other dates are left out before the costly search for repeated ones.
        touched = clean.select(F.col("Order_Date").alias("_touched")).distinct()
        same = parse_day_first_date("order_date") == F.col("_touched")
        write_generation(cleanse.clean_sales(received.join(touched, same, "left_semi")), f"{where.root}/touched_sales")
        sales = table_scan(spark, f"{where.root}/touched_sales", CLEAN_SCHEMA)
    facts = star.fact_sales_latest(sales, merged["customer"], merged["product"])
    overwrite_partitions(facts, where.facts, "Partition_Date")
    for label, summary in summaries.items():
        for row in summary.collect():
            log.info("%s merge: %s keys %s", label, row["action"], row["keys"])
    return summaries


def silver_incremental_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all landed lines as one batch to the stored dimensions; returns the batch's written facts."""
    where = StarLocations(new_work_dir(spark, "silver"))
    incremental_load(
        inputs.source_lines(spark, base_dir),
        where,
        _stored(spark, base_dir, CUSTOMER),
        _stored(spark, base_dir, PRODUCT),
    )
    return table_scan(spark, where.facts, FACT_SCHEMA)


def _merged_dimension(spark: SparkSession, base_dir: str, clean: DataFrame, spec: DimensionSpec) -> DataFrame:
    location = new_work_dir(spark, f"dim_{spec.label}")
    return merge_and_write(_stored(spark, base_dir, spec), history.incoming_members(clean, spec), spec, location)


def fact_lookup_misses(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean sales finding no customer or no product version in force after merging the batch."""
    clean = staged_clean_sales(spark, base_dir)
    flags = clean.select("Order_No", "Order_Date", "Customer_Name", "Product_Name")
    for spec, flag in ((CUSTOMER, "missing_customer"), (PRODUCT, "missing_product")):
        dim = _merged_dimension(spark, base_dir, clean, spec)
        hits = pit_join(flags.select(spec.name, "Order_Date").distinct(), dim, spec)
        found = hits.filter(F.col(spec.key).isNotNull()).select(spec.name, "Order_Date").distinct()
        flags = flags.join(found.withColumn("_hit", F.lit(True)), [spec.name, "Order_Date"], "left").select(
            *[c for c in flags.columns], F.col("_hit").isNull().alias(flag)
        )
    return flags.filter(F.col("missing_customer") | F.col("missing_product")).select(
        "Order_No", "Order_Date", "Customer_Name", "Product_Name", "missing_customer", "missing_product"
    )


def fact_sales_closed_after_merge(spark: SparkSession, base_dir: str) -> DataFrame:
    """Facts of all clean sales against the merged customer and product history under the inclusive rule.

    With ``Valid_From <= d <= coalesce(Valid_Until, 2099-12-31)`` a sale dated
    on a change day matches both the closing and the opening version, so such
    sales appear twice; comparing the row count with the clean rows measures
    that duplication.
    """
    clean = staged_clean_sales(spark, base_dir)
    customers = _merged_dimension(spark, base_dir, clean, CUSTOMER)
    products = _merged_dimension(spark, base_dir, clean, PRODUCT)
    return star.fact_sales(clean, customers, products, CLOSED)


def sales_per_customer_version(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sales and totals of every customer version after merging the batch, versions without sales kept."""
    from starling.operators.reports import sales_per_version

    clean = staged_clean_sales(spark, base_dir)
    dim = _merged_dimension(spark, base_dir, clean, CUSTOMER)
    return sales_per_version(dim, clean, CUSTOMER.name, CUSTOMER.key)


def sales_by_customer_type_as_of(spark: SparkSession, base_dir: str) -> DataFrame:
    """Revenue per year by the customer type in force on each sale's date, after the incremental load."""
    where = StarLocations(new_work_dir(spark, "silver"))
    incremental_load(
        inputs.source_lines(spark, base_dir),
        where,
        _stored(spark, base_dir, CUSTOMER),
        _stored(spark, base_dir, PRODUCT),
    )
    facts = table_scan(spark, where.facts, FACT_SCHEMA)
    customers = table_scan(spark, where.customers, CUSTOMER.schema)
    typed = types_in_force(facts, customers)
    return typed.groupBy(F.year("Date_Key").cast("int").alias("Year"), "Customer_Type").agg(
        F.count("*").alias("lines"), F.sum("Total").alias("revenue")
    )


def types_in_force(facts: DataFrame, customers: DataFrame) -> DataFrame:
    """Facts with the Customer_Type of the version whose key matches and whose interval holds Date_Key."""
    from starling.operators.joins import resolve_versions

    resolved = resolve_versions(
        facts.filter(F.col("Customer_Key").isNotNull()),
        customers,
        "Customer_Key",
        "Date_Key",
        ("Customer_Type",),
        latest_only=True,
    ).select("Customer_Key", "Date_Key", F.col("_r_Customer_Type").alias("Customer_Type"))
    return facts.join(resolved, ["Customer_Key", "Date_Key"], "left")


def replay_batches(
    stored: DataFrame, events: DataFrame, spec: DimensionSpec, batch_order: str, at_once: int = EVENTS_AT_ONCE
) -> tuple[DataFrame, DataFrame]:
    """Stored history after applying batches one after another, and the merge action of each member and batch.

    ``events`` has the chosen row of every member and batch (:func:`history.batch_events`). All
    members advance by up to ``at_once`` batches at a time; only those with further batches go on
    to the next step, with nothing but their open versions. So no row grows with the number of
    batches, and a member that is in all of them delays no other.
    """
    spark, root = stored.sparkSession, new_work_dir(stored.sparkSession, f"replay-{spec.label}")
    by_member = Window.partitionBy(spec.key).orderBy(batch_order)
    numbered = events.select(
        "*",
        F.floor((F.row_number().over(by_member) - 1) / at_once).cast("int").alias("step"),
        F.lead(spec.key, at_once).over(by_member).isNotNull().alias("more"),
    )
    write_generation(numbered, f"{root}/events", ("step",))
    numbered = table_scan(spark, f"{root}/events", numbered.schema)
    add_load(stored.where(F.col("Valid_Until").isNotNull()).select(*spec.columns), f"{root}/versions")
    state = history.open_state(stored, spec)
    for step in range((numbered.agg(F.max("step")).first()[0] or 0) + 1):
        folded = history.fold_batches(state, numbered.where(F.col("step") == step), spec, batch_order)
        write_generation(folded, f"{root}/step-{step}")
        folded = table_scan(spark, f"{root}/step-{step}", folded.schema)
        done = history.folded_versions(folded.where(~F.col("more")), spec, "open")
        add_load(done.unionByName(history.folded_versions(folded, spec, "closed")), f"{root}/versions")
        actions = folded.select(spec.key, F.explode("actions").alias("_did"))
        actions = actions.select(spec.key, F.col("_did.o").alias(batch_order), F.col("_did.action").alias("action"))
        add_load(actions, f"{root}/actions")
        state = folded.where("more").select(spec.key, "open")
    return table_scan(spark, f"{root}/versions", spec.schema), table_scan(spark, f"{root}/actions", actions.schema)


def replay_deliveries(
    lines: DataFrame, landing: DataFrame, stored: DataFrame, spec: DimensionSpec, at_once: int = EVENTS_AT_ONCE
) -> tuple[DataFrame, DataFrame]:
    """Stored history after applying each delivery, in arrival order, as its own batch, and what each did.

    Each delivery's lines are cleansed on their own (validated and filled;
    exact repeats cannot change a delivery's earliest row per name), and the
    chosen row per (delivery, name) is found with one keyed aggregate. See :func:`replay_batches`.
    """
    order = landing.select("delivery_id", F.struct("delivered_at", "delivery_id").alias("_order"))
    typed = cleanse.apply_types(lines, keep=("delivery_id",))
    clean = attach_deliveries(cleanse.fill_unknown(cleanse.quality_filter(typed)), order, "inner")
    return replay_batches(stored, history.batch_events(clean, spec, "_order"), spec, "_order", at_once)


def _replayed(spark: SparkSession, base_dir: str, spec: DimensionSpec) -> tuple[DataFrame, DataFrame]:
    lines, landing = inputs.order_lines(spark, base_dir), inputs.landing_files(spark, base_dir)
    return replay_deliveries(lines, landing, _stored(spark, base_dir, spec), spec)


def scd2_product_replay_deliveries(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored product history after every delivery is merged in arrival order, each as its own batch."""
    return _replayed(spark, base_dir, PRODUCT)[0]


def scd2_replay_deliveries(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored customer history after every delivery is merged in arrival order, each as its own batch."""
    return _replayed(spark, base_dir, CUSTOMER)[0]


def scd2_product_replay_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per delivery, how many product keys were new, unchanged, changed or late when it was merged in its turn."""
    actions = _replayed(spark, base_dir, PRODUCT)[1]
    counts = actions.groupBy(F.col("_order.delivery_id").alias("delivery_id")).agg(
        *[F.count_if(F.col("action") == a).alias(f"{a}_keys") for a in history.ACTIONS]
    )
    deliveries = inputs.landing_files(spark, base_dir).select("delivery_id")
    return deliveries.join(counts, "delivery_id", "left").na.fill(0, [f"{a}_keys" for a in history.ACTIONS])


# Reference SQL (DuckDB) stating what the history jobs return.
_AS_OF_LITERAL = "DATE '2016-06-30'"
_C_DATE = 'c."Order_Date"'
_CR_DATE = 'cr."Order_Date"'
_FC_DATE = 'fc."Order_Date"'
_Q = _sql.q
_CLEAN = _sql.clean_cte()

CURRENT_VERSIONS_SQL = "SELECT * FROM customer_versions WHERE \"Valid_Until\" IS NULL"
CUSTOMER_AS_OF_SQL = f"SELECT * FROM customer_versions v WHERE {_sql.in_force('v', _AS_OF_LITERAL)}"


def _pit_sql(closed: bool) -> str:
    return (
        f"WITH {_CLEAN} SELECT c.\"Order_No\", c.\"Order_Date\", c.\"Customer_Name\", v.\"Customer_Key\", v.\"Valid_From\" "
        f"FROM clean c LEFT JOIN customer_versions v ON c.\"Customer_Name\" = v.\"Customer_Name\" "
        f"AND {_sql.in_force('v', _C_DATE, closed)}"
    )


POINT_IN_TIME_JOIN_SQL = _pit_sql(False)
POINT_IN_TIME_JOIN_CLOSED_SQL = _pit_sql(True)

DETECT_CHANGES_SQL = (
    f"WITH {_CLEAN}, {_sql.incoming_cte(CUSTOMER)} SELECT i.\"Customer_Key\", i.\"Customer_Name\", i.\"Address\", "
    "i.\"City\", i.\"State\", i.\"Customer_Type\", i.\"Order_Date\", max(v.\"Valid_From\") AS current_valid_from "
    "FROM incoming i JOIN customer_versions v ON i.\"Customer_Key\" = v.\"Customer_Key\" AND v.\"Valid_Until\" IS NULL "
    "WHERE NOT (" + " AND ".join(f"i.{_Q(c)} IS NOT DISTINCT FROM v.{_Q(c)}" for c in CUSTOMER.tracked) + ") "
    "GROUP BY 1, 2, 3, 4, 5, 6, 7"
)


def _classified(spec: DimensionSpec, stored: str) -> str:
    return f"WITH {_CLEAN}, {_sql.incoming_cte(spec)}, {_sql.classified_cte(spec, stored)}"


def _summary_sql(spec: DimensionSpec, stored: str) -> str:
    return (
        f"{_classified(spec, stored)}, actions AS (SELECT * FROM (VALUES ('new'), ('unchanged'), "
        "('changed'), ('late')) t(action)), n AS (SELECT action, count(*) AS k FROM classified GROUP BY 1) "
        "SELECT a.action, CAST(coalesce(n.k, 0) AS BIGINT) AS keys, "
        "CAST(CASE WHEN a.action IN ('new', 'changed') THEN coalesce(n.k, 0) ELSE 0 END AS BIGINT) AS rows_inserted, "
        "CAST(CASE WHEN a.action = 'changed' THEN coalesce(n.k, 0) ELSE 0 END AS BIGINT) AS rows_closed "
        "FROM actions a LEFT JOIN n ON a.action = n.action"
    )


SCD2_SUMMARY_SQL = _summary_sql(CUSTOMER, "customer_versions")
SCD2_PRODUCT_SUMMARY_SQL = _summary_sql(PRODUCT, "product_versions")
def _late_changes_sql(spec: DimensionSpec, stored: str) -> str:
    return (
        f"{_classified(spec, stored)} SELECT {_Q(spec.key)}, {_Q(spec.name)}, \"Order_Date\", "
        "\"c_Valid_From\" AS current_valid_from, list_filter(["
        + ", ".join(f"CASE WHEN NOT ({_Q(c)} IS NOT DISTINCT FROM {_Q('c_' + c)}) THEN '{c}' END" for c in spec.tracked)
        + "], lambda x: x IS NOT NULL) AS changed_columns FROM classified WHERE action = 'late'"
    )


SCD2_LATE_CHANGES_SQL = _late_changes_sql(CUSTOMER, "customer_versions")
SCD2_PRODUCT_LATE_CHANGES_SQL = _late_changes_sql(PRODUCT, "product_versions")
CUSTOMER_CHANGE_FREQUENCY_SQL = (
    f"{_classified(CUSTOMER, 'customer_versions')} "
    + " UNION ALL ".join(
        f"SELECT '{c}' AS attribute, count(*) FILTER (WHERE NOT ({_Q(c)} IS NOT DISTINCT FROM {_Q('c_' + c)})) AS changed_members, "
        "count(*) AS members FROM classified WHERE action IN ('changed', 'late', 'unchanged')"
        for c in CUSTOMER.tracked
    )
)
SCD2_MERGE_SQL = f"WITH {_CLEAN}, {_sql.merged_cte(CUSTOMER, 'customer_versions')} SELECT * FROM merged"
SCD2_PRODUCT_MERGE_SQL = f"WITH {_CLEAN}, {_sql.merged_cte(PRODUCT, 'product_versions')} SELECT * FROM merged"

def _history_check_sql(spec: DimensionSpec, stored: str) -> str:
    key, name = _Q(spec.key), _Q(spec.name)
    out = f"{key}, {name}, \"Valid_From\", \"Valid_Until\""
    row = ", ".join(_Q(c) for c in spec.columns)
    end = "coalesce({t}.\"Valid_Until\", DATE '9999-12-31')"
    return (
        f"WITH v AS (SELECT * FROM {stored}), "
        "nonempty AS (SELECT *, row_number() OVER () AS rid FROM v WHERE \"Valid_Until\" IS NULL OR \"Valid_Until\" > \"Valid_From\"), "
        f"p AS (SELECT {out}, 'multiple_open' AS problem FROM v WHERE \"Valid_Until\" IS NULL AND {key} IN "
        f"(SELECT {key} FROM v WHERE \"Valid_Until\" IS NULL GROUP BY 1 HAVING count(*) > 1) "
        f"UNION ALL SELECT {out}, 'inverted' FROM v WHERE \"Valid_Until\" < \"Valid_From\" "
        f"UNION ALL SELECT {out}, 'empty' FROM v WHERE \"Valid_Until\" = \"Valid_From\" "
        f"UNION ALL SELECT a.{key}, a.{name}, a.\"Valid_From\", a.\"Valid_Until\", 'overlap' FROM nonempty a "
        f"WHERE EXISTS (SELECT 1 FROM nonempty b WHERE b.{key} = a.{key} AND b.rid <> a.rid "
        f"AND b.\"Valid_From\" < {end.format(t='a')} AND a.\"Valid_From\" < {end.format(t='b')}) "
        f"UNION ALL SELECT {out}, 'key_mismatch' FROM v WHERE {key} <> md5({name}) "
        f"UNION ALL SELECT {out}, 'repeated' FROM v WHERE ({row}) IN (SELECT ({row}) FROM v GROUP BY ALL HAVING count(*) > 1)) "
        "SELECT * FROM p"
    )


SCD2_HISTORY_CHECK_SQL = _history_check_sql(CUSTOMER, "customer_versions")
SCD2_PRODUCT_HISTORY_CHECK_SQL = _history_check_sql(PRODUCT, "product_versions")


def _merged_both() -> str:
    cust = _sql.merged_cte(CUSTOMER, "customer_versions", "merged_c", "c_")
    prod = _sql.merged_cte(PRODUCT, "product_versions", "merged_p", "p_")
    return f"{_CLEAN}, {cust}, {prod}"


SILVER_INCREMENTAL_LOAD_SQL = (
    f"WITH {_merged_both()}, cr AS (SELECT *, row_number() OVER () AS rid FROM clean), "
    "fc AS (SELECT cr.*, dc.\"Customer_Key\" FROM cr LEFT JOIN merged_c dc ON cr.\"Customer_Name\" = dc.\"Customer_Name\" "
    f"AND {_sql.in_force('dc', _CR_DATE)} QUALIFY row_number() OVER (PARTITION BY rid ORDER BY dc.\"Valid_From\" DESC NULLS LAST, "
    "dc.\"Customer_Key\" DESC NULLS LAST) = 1), "
    "fp AS (SELECT fc.*, dp.\"Product_Key\" FROM fc LEFT JOIN merged_p dp ON fc.\"Product_Name\" = dp.\"Product_Name\" "
    f"AND {_sql.in_force('dp', _FC_DATE)} QUALIFY row_number() OVER (PARTITION BY rid ORDER BY dp.\"Valid_From\" DESC NULLS LAST, "
    "dp.\"Product_Key\" DESC NULLS LAST) = 1) "
    + "SELECT " + _sql.FACT_SELECT.replace("dc.", "c.").replace("dp.", "c.") + " FROM fp c"
)
FACT_LOOKUP_MISSES_SQL = (
    f"WITH {_merged_both()}, f AS (SELECT c.\"Order_No\", c.\"Order_Date\", c.\"Customer_Name\", c.\"Product_Name\", "
    "NOT EXISTS (SELECT 1 FROM merged_c v WHERE v.\"Customer_Name\" = c.\"Customer_Name\" AND "
    + _sql.in_force("v", 'c."Order_Date"')
    + ") AS missing_customer, NOT EXISTS (SELECT 1 FROM merged_p v WHERE v.\"Product_Name\" = c.\"Product_Name\" AND "
    + _sql.in_force("v", 'c."Order_Date"')
    + ") AS missing_product FROM clean c) SELECT * FROM f WHERE missing_customer OR missing_product"
)
SALES_PER_CUSTOMER_VERSION_SQL = (
    f"WITH {_CLEAN}, {_sql.merged_cte(CUSTOMER, 'customer_versions')}, "
    "v AS (SELECT DISTINCT \"Customer_Key\", \"Customer_Name\", \"Valid_From\", \"Valid_Until\" FROM merged) "
    "SELECT v.\"Customer_Key\", v.\"Valid_From\", v.\"Valid_Until\", count(c.\"Total\") AS sales, "
    "CASE WHEN count(c.\"Total\") > 0 THEN sum(c.\"Total\") END AS total_amount FROM v LEFT JOIN clean c "
    f"ON c.\"Customer_Name\" = v.\"Customer_Name\" AND {_sql.in_force('v', _C_DATE)} GROUP BY 1, 2, 3"
)
FACT_SALES_CLOSED_AFTER_MERGE_SQL = (
    f"WITH {_merged_both()} SELECT {_sql.FACT_SELECT} FROM clean c "
    f"LEFT JOIN merged_c dc ON c.\"Customer_Name\" = dc.\"Customer_Name\" AND {_sql.in_force('dc', _C_DATE, True)} "
    f"LEFT JOIN merged_p dp ON c.\"Product_Name\" = dp.\"Product_Name\" AND {_sql.in_force('dp', _C_DATE, True)}"
)
