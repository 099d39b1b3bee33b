"""Products that customers buy in the same order more often than chance.

Orders with the same products are counted as one basket with a weight, so frequent baskets cost one row. A basket of very
many products is cut into blocks, and pairs of blocks are dealt out over all tasks; no order is too large for one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.operators.lookup import lookup_join
from salesmart.operators.storage import materialize
from salesmart.sources.tables import Sources

#: Products in a block of a large basket.
BLOCK = 64


def weighted_baskets(sources: Sources) -> DataFrame:
    """Distinct sets of known products (``products``, ascending) with the number of ``orders`` that hold just these."""
    known = sources.product.select("product_id").distinct()
    bought = lookup_join(sources.sales_order_detail.select("sales_order_id", "product_id"), known, "product_id", "left_semi")
    per_order = bought.groupBy("sales_order_id").agg(F.sort_array(F.collect_set("product_id")).alias("products"))
    return per_order.groupBy("products").agg(F.count("*").alias("orders"))


def block_pairs(baskets: DataFrame, size: int = BLOCK) -> DataFrame:
    """``one`` and ``two``: every pair of blocks of a basket, each block also with itself; ``two`` is never before ``one``."""
    large = F.size("products") > size
    blocks = F.transform(F.sequence(F.lit(0), F.ceil(F.size("products") / size).cast("int") - 1), lambda k: F.slice("products", k * size + 1, F.lit(size)))
    first = baskets.where(large).withColumn("blocks", blocks).select("orders", "blocks", F.posexplode("blocks").alias("k", "one"))
    cut = first.select("orders", "one", F.explode(F.slice("blocks", F.col("k") + 1, F.size("blocks"))).alias("two")).repartition("one", "two")
    return baskets.where(~large).select("orders", F.col("products").alias("one"), F.col("products").alias("two")).unionByName(cut)


def products_bought_together(sources: Sources, folder: str, least_orders: int = 3) -> DataFrame:
    """Pairs of products that at least ``least_orders`` orders hold both of, with a lift above 1.

    The lift is the number of orders with both, over the number expected if products were bought independently.
    It is compared with 1 in whole numbers. ``folder`` takes the baskets, which are read several times.
    """
    baskets = materialize(weighted_baskets(sources), f"{folder}/baskets")
    everything = baskets.agg(F.coalesce(F.sum("orders"), F.lit(0))).first()[0]
    held = baskets.select("orders", F.explode("products").alias("product_id")).groupBy("product_id").agg(F.sum("orders").alias("n"))
    frequent = materialize(held.where(F.col("n") >= least_orders), f"{folder}/frequent")  # a rarer product has no frequent pair

    side = lambda end: frequent.select(F.col("product_id").alias(f"product_id_{end}"), F.col("n").alias(f"orders_{end}"))
    firsts = block_pairs(baskets).select("orders", F.explode("one").alias("product_id_a"), "two")
    firsts = lookup_join(firsts, side("a").select("product_id_a"), "product_id_a", "left_semi")
    pairs = firsts.select("orders", "product_id_a", F.explode(F.filter("two", lambda b: b > F.col("product_id_a"))).alias("product_id_b"))
    together = pairs.groupBy("product_id_a", "product_id_b").agg(F.sum("orders").alias("orders_together")).where(F.col("orders_together") >= least_orders)
    counted = lookup_join(lookup_join(together, side("a"), "product_id_a"), side("b"), "product_id_b")
    exact = lambda c: F.col(c).cast("decimal(19,0)")
    return counted.where(exact("orders_together") * F.lit(everything).cast("decimal(19,0)") > exact("orders_a") * exact("orders_b")).select(
        "product_id_a", "product_id_b", "orders_together", "orders_a", "orders_b",
        (F.col("orders_together").cast("double") * everything / (F.col("orders_a").cast("double") * F.col("orders_b"))).alias("lift"),
    )
