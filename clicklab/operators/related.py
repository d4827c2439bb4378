"""Products that are viewed together."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Products of a session that one task pairs at once. A session with more, such as a
# crawler's, is cut into blocks, and each two blocks are paired on their own.
BLOCK_PRODUCTS = 200


def session_blocks(views: DataFrame, most: int = BLOCK_PRODUCTS) -> DataFrame:
    """(session_id, blocks, block, products) from distinct (session_id, product_id): each
    session's products in as few blocks of about ``most`` as hold them."""
    sizes = views.groupBy("session_id").agg(F.ceil(F.count(F.lit(1)) / most).cast("int").alias("blocks"))
    return (views.join(sizes, "session_id")
                 .groupBy("session_id", "blocks", F.pmod(F.xxhash64("product_id"), "blocks").alias("block"))
                 .agg(F.collect_list("product_id").alias("products")))


def related_products(views: DataFrame, blocks: DataFrame, top: int = 10) -> DataFrame:
    """Per product, the ``top`` others viewed in most of its sessions, ties going to the
    smaller id. ``views`` has distinct (session_id, product_id); ``blocks`` comes from
    :func:`session_blocks`.

    Each pair of products is counted once, within map tasks first, and then listed for both.
    """
    within = (blocks.select(F.explode("products").alias("a"), "products")
                    .select("a", F.explode("products").alias("b")).where("a < b"))
    parted = blocks.where("blocks > 1").drop("blocks")
    others = parted.select("session_id", F.col("block").alias("other"), F.col("products").alias("more"))
    across = (parted.join(others, "session_id").where("block < other")
                    .repartition("session_id", "block", "other")
                    .select(F.explode("products").alias("x"), "more").select("x", F.explode("more").alias("y"))
                    .select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")))
    pairs = within.unionByName(across).groupBy("a", "b").agg(F.count(F.lit(1)).alias("sessions"))
    both = F.explode(F.array(F.struct(F.col("a").alias("product_id"), F.col("b").alias("related_product_id")),
                             F.struct(F.col("b").alias("product_id"), F.col("a").alias("related_product_id"))))
    best = Window.partitionBy("product_id").orderBy(F.desc("sessions"), "related_product_id")
    ranked = (pairs.select(both.alias("p"), "sessions").select("p.*", "sessions")
                   .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top))
    totals = views.groupBy("product_id").agg(F.count(F.lit(1)).alias("product_sessions"))
    return ranked.join(totals, "product_id").select(
        "product_id", "rank", "related_product_id", "sessions", "product_sessions",
        (F.col("sessions") / F.col("product_sessions")).alias("share"))
