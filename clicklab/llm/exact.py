"""Exact duplicates: group by a 128-bit content hash, then compare the bytes."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicklab.sources.scratch import Scratch


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     content_hash: Callable[[Column], Column] = F.md5) -> DataFrame:
    """(id, keep_id, group_size, kept, text_sha256) for every row of ``docs``.

    Texts are equal when their bytes are; a null text counts as empty. Of a group the
    row with the largest id stays (``keep_id``); a group whose ids are all null has no
    such row. Rows that repeat the largest id all count as kept, since nothing tells
    them apart. Other columns are ignored.

    Grouping is by hash and text, so it compares bytes and sends each text of a scan
    partition once, however many copies it has. The rows are joined back by the hash
    alone; only where one hash stands for several texts does the text join them too.
    """
    scratch = Scratch(docs.sparkSession, "exact_duplicates")
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("id"), text.alias("text")).withColumn("hash", content_hash(F.col("text")))
    groups = rows.groupBy("hash", "text").agg(F.max("id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    sizes = scratch.keep(groups.select("hash", "keep_id", "group_size"), "sizes")
    clashes = scratch.keep(sizes.groupBy("hash").count().where("count > 1").select("hash"), "clashes")

    narrow = rows.select("id", "hash", F.sha2("text", 256).alias("text_sha256"))
    if clashes.isEmpty():
        found = narrow.join(sizes, "hash")
    else:
        found = (narrow.join(clashes, "hash", "left_anti").join(sizes, "hash")
                 .unionByName(rows.join(clashes, "hash", "left_semi").join(groups, ["hash", "text"])
                                  .select("hash", "id", F.sha2("text", 256).alias("text_sha256"),
                                          "keep_id", "group_size")))
    return found.select(F.col("id").alias(id_col), "keep_id", "group_size",
                        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")
