"""Products that are bought in the same order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starling.operators.reports import order_number
from starling.schema import UNKNOWN

#: Products of one order that a task pairs with the order's other products.
PRODUCTS_AT_ONCE = 1_000


def basket_items(clean: DataFrame) -> DataFrame:
    """Each product of each order once; lines without an order number or with an unknown product are left out."""
    items = clean.select(order_number().alias("order_number"), "Product_Name")
    return items.where(F.col("order_number").rlike(r"\S") & (F.col("Product_Name") != UNKNOWN)).distinct()


def bought_together(items: DataFrame) -> DataFrame:
    """Pairs of products that share orders, and how much more often than chance (``lift``).

    ``items`` come from :func:`basket_items` and are read several times, so pass a written table.
    While pairs are formed, digests stand for the names, which can be long. An order with very many products is split: each of its parts meets all of its products elsewhere.
    """
    orders = items.groupBy("order_number").agg(F.count("*").alias("products"))
    total = orders.count()
    sold = items.groupBy("Product_Name").agg(F.count("*").alias("orders"))
    digest = F.md5(F.col("Product_Name").cast("binary"))
    parts = F.ceil(F.col("products") / PRODUCTS_AT_ONCE).cast("int")
    shared = items.join(orders.where("products > 1"), "order_number").select("order_number", digest.alias("product"), parts.alias("parts"))
    one = shared.select("order_number", F.col("product").alias("one"), F.pmod(F.xxhash64("product"), "parts").cast("int").alias("part"))
    other = shared.select(
        "order_number", F.col("product").alias("other"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part")
    )
    pairs = one.join(other, ["order_number", "part"]).where(F.col("one") < F.col("other"))
    counts = pairs.groupBy("one", "other").agg(F.count("*").alias("shared"))

    def named(side: str) -> DataFrame:
        return sold.select(digest.alias(side), F.struct(F.col("Product_Name").alias("name"), "orders").alias(f"{side}_sold"))

    found = counts.join(named("one"), "one").join(named("other"), "other")
    a, b = F.least("one_sold", "other_sold"), F.greatest("one_sold", "other_sold")
    return found.select(
        a["name"].alias("product_a"),
        b["name"].alias("product_b"),
        F.col("shared").alias("orders"),
        a["orders"].alias("orders_a"),
        b["orders"].alias("orders_b"),
        (F.col("shared") * F.lit(float(total)) / (a["orders"].cast("double") * b["orders"])).alias("lift"),
    )
