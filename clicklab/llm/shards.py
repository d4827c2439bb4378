"""Shards of near equal size from sampled splitters."""

from __future__ import annotations

import heapq
from collections import defaultdict

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from clicklab.sources.scratch import Scratch

SAMPLES_PER_RANGE = 20
# Rows that one task numbers.
CELL_ROWS = 1_000_000


def _splitters(rows: DataFrame, total: int, ranges: int) -> np.ndarray:
    """Quantiles of a sample of keys in which a row's chance grows with its size. The
    sample has ``SAMPLES_PER_RANGE * ranges`` rows on average, whatever the input."""
    wanted = SAMPLES_PER_RANGE * ranges
    # The row's own hash draws it, so that a repeated task draws the same rows.
    draw = F.pmod(F.xxhash64("id", F.lit("draw")), F.lit(1 << 40)) / F.lit(float(1 << 40))
    sample = rows.where(draw * float(total) < F.col("size") * float(wanted)).select("key")
    keys = np.sort(np.array([r[0] for r in sample.collect()], np.int64))
    return np.unique(keys[np.arange(1, ranges) * len(keys) // ranges]) if len(keys) else keys


def balanced_shards(docs: DataFrame, shards: int = 8, ranges_per_shard: int = 64,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, size, text_crc32, shard, slot) for every row of ``docs``: shards 0 to
    ``shards`` - 1 with near equal sums of sizes, and gapless slots from 0 in each.

    A size is the text's UTF-8 bytes plus 1; a null text counts as empty. Rows with
    equal texts share a shard unless they alone exceed a shard's share, in which case
    they are spread. Repeated rows, null ids and an empty table are fine; other columns
    are ignored. The same table gives the same shards.

    Rows are range-partitioned by the text's hash at sampled splitters. Every range's
    exact size is then summed, texts that outweigh a range are ranges of their own, and
    the ranges, largest first, each go to the emptiest shard. What reaches the driver is
    a sample and one row for each range, both bounded by the number of ranges.
    """
    spark = docs.sparkSession
    scratch = Scratch(spark, "balanced_shards")
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = scratch.keep(
        docs.select(F.col(id_col).alias("id"), (F.octet_length(text) + F.lit(1)).cast("long").alias("size"),
                    F.crc32(text).alias("text_crc32"), F.xxhash64(text).alias("key")), "rows")
    total = rows.agg(F.sum("size")).first()[0] or 0
    ranges = shards * ranges_per_shard
    splitters = _splitters(rows, total, ranges)

    # Texts whose copies outweigh a range: fewer than there are ranges.
    heavy = {r["key"]: r["size"] for r in rows.groupBy("key").agg(F.sum("size").alias("size"))
             .where(F.col("size") * F.lit(ranges) > F.lit(total)).collect()}
    own = np.array(sorted(heavy), np.int64)
    split = np.array([-(-heavy[k] * ranges // total) if heavy[k] * shards > total else 1 for k in own.tolist()], np.int64)
    base = len(splitters) + 1 + np.concatenate([[0], np.cumsum(split)])

    @F.pandas_udf("int")
    def range_of(key: pd.Series, spread: pd.Series) -> pd.Series:
        found = np.searchsorted(splitters, key.to_numpy(), "right")
        if len(own):
            at = np.minimum(np.searchsorted(own, key.to_numpy()), len(own) - 1)
            found = np.where(own[at] == key.to_numpy(), base[at] + spread.to_numpy() % split[at], found)
        return pd.Series(found.astype(np.int32))

    spread = F.pmod(F.xxhash64("id", F.lit("spread")), F.lit(1 << 40))
    placed = scratch.keep(rows.withColumn("range", range_of("key", spread)).drop("key"), "placed")
    sums = placed.groupBy("range").agg(F.sum("size").alias("size"), F.count(F.lit(1)).alias("n")).collect()

    emptiest = [(0, s) for s in range(shards)]
    shard_of, cells = {}, defaultdict(int)
    for r in sorted(sums, key=lambda r: (-r["size"], r["range"])):
        filled, shard = heapq.heappop(emptiest)
        heapq.heappush(emptiest, (filled + r["size"], shard))
        shard_of[r["range"]], cells[r["range"]] = shard, -(-r["n"] // CELL_ROWS)
    plan = spark.createDataFrame([(r, s, cells[r]) for r, s in shard_of.items()], "range int, shard int, cells long")

    # A range's rows are numbered in cells of about CELL_ROWS; a cell starts where those
    # before it in its shard end.
    celled = (placed.join(F.broadcast(plan), "range")
                    .withColumn("cell", F.pmod(F.xxhash64("id", "range"), F.col("cells"))))
    in_shard = Window.partitionBy("shard").orderBy("range", "cell").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (celled.groupBy("shard", "range", "cell").agg(F.count(F.lit(1)).alias("n"))
                     .withColumn("before", F.coalesce(F.sum("n").over(in_shard), F.lit(0)))
                     .select("range", "cell", "before"))
    in_cell = Window.partitionBy("range", "cell").orderBy("id", "text_crc32")
    return (celled.withColumn("place", F.row_number().over(in_cell) - 1).join(offsets, ["range", "cell"])
                  .select(F.col("id").alias(id_col), "size", "text_crc32", "shard",
                          (F.col("before") + F.col("place")).cast("long").alias("slot")))
