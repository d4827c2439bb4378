"""Mix sources to target weights by hash thresholds, without sorting documents."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from clicklab.sources.scratch import Scratch

COARSE, FINE = 1 << 12, 1 << 12
# A document with more than this share of its source is placed on its own terms.
LARGE = 100


def word_count(text: Column) -> Column:
    """Maximal runs of characters other than the space and U+0009 to U+000D; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def _targets(sizes: DataFrame, weights: Sequence[int], total_percent: int, repeats: int) -> DataFrame:
    """Each source's target. Sources are filled in proportion to their weights, as water
    fills joined basins; one that reaches its limit passes the rest on. A row stands for
    a source here, so one task orders them."""
    every = Window.partitionBy(F.lit(0))
    by_name = every.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*(F.lit(float(w)) for w in weights)),
                          (F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights))) + 1).cast("int"))
    limit = F.col("source_size") * F.lit(float(repeats))
    rising = every.orderBy("full_at", "key")
    rest = rising.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    before = F.coalesce(F.sum("limit").over(rising.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    level = (F.sum("source_size").over(every) * F.lit(total_percent / 100) - before) / F.sum("weight").over(rest)
    whole = rising.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return (sizes.withColumn("weight", weight).withColumn("limit", limit)
                 .withColumn("full_at", F.col("limit") / F.col("weight")).withColumn("level", level)
                 .withColumn("level", F.first(F.when(F.col("level") < F.col("full_at"), F.col("level")), True).over(whole))
                 .withColumn("target", F.least("limit", F.coalesce(F.col("level") * F.col("weight"), "limit")))
                 .select("key", "source_size", "target"))


def _nearest(sums: DataFrame, budgets: DataFrame) -> DataFrame:
    """(key, cut, filled): the last bucket of the run from the first bucket on whose sum
    comes nearest to the key's budget, or -1 where taking none does."""
    running = Window.partitionBy("key").orderBy("bucket")
    return (sums.withColumn("filled", F.sum("size").over(running)).join(budgets, "key")
                .groupBy("key").agg(F.min_by(F.struct("bucket", "filled"), F.abs(F.col("filled") - F.col("budget"))).alias("at"),
                                    F.first("budget").alias("budget"))
                .withColumn("some", F.abs(F.col("at.filled") - F.col("budget")) < F.col("budget"))
                .select("key", F.when(F.col("some"), F.col("at.bucket")).otherwise(-1).alias("cut"),
                        F.when(F.col("some"), F.col("at.filled")).otherwise(0).alias("filled")))


def mix_sources(docs: DataFrame, weights: Sequence[int] = (3, 1, 2), total_percent: int = 150,
                repeats: int = 2, id_col: str = "doc_id", text_col: str = "text",
                source_col: str = "source") -> DataFrame:
    """``docs`` with a struct ``mix`` of (size, source_size, target, taken), in words.

    Sources in code-point order, null last, have the ``weights`` in turn and share
    ``total_percent`` of all words; a source stops at ``repeats`` times its own words and
    the others share what it leaves. A document is taken whole, 0 to ``repeats`` times
    (``taken`` counts its repeats), by a hash of its id, so the same table gives the same
    mix and a smaller target takes a subset. Rows that repeat an id are taken together,
    and so are rows with a null id. Null and blank texts have no words and take none. A
    column named ``mix`` is replaced.

    Words are summed by source and hash bucket. Only the bucket in which a budget ends is
    summed again by finer buckets. Documents over a hundredth of their source come first
    and the others make up for the difference, so one long text does not throw a small
    source off its target.
    """
    scratch = Scratch(docs.sparkSession, "mix_sources")
    key = F.coalesce(F.concat(F.lit("="), F.col(source_col)), F.lit(""))
    bucket = F.pmod(F.xxhash64(F.col(id_col)), F.lit(COARSE * FINE)).cast("int")
    rows = scratch.keep(docs.select(F.col(source_col).alias("source"), key.alias("key"),
                                    word_count(F.col(text_col)).alias("size"), bucket.alias("bucket")), "rows")
    sizes = rows.groupBy("key", "source").agg(F.sum("size").alias("source_size"))
    targets = scratch.keep(_targets(sizes, weights, total_percent, repeats), "targets")

    large = F.col("size") * F.lit(LARGE) > F.col("source_size")
    part = (F.when(F.col("target") >= F.col("source_size") * repeats, 0.0)
             .otherwise(F.col("target") - F.floor(F.col("target") / F.col("source_size")) * F.col("source_size")))
    rows = rows.join(targets.withColumn("part", part), "key")
    sums = rows.where(large).groupBy("key", "bucket").agg(F.sum("size").alias("size"))
    share = rows.where(large).groupBy("key").agg(F.sum(F.col("size") * F.col("part") / F.col("source_size")).alias("budget"))
    first = scratch.keep(_nearest(sums, share), "large")

    small = rows.where(~large)
    budgets = (targets.withColumn("part", part).join(first, "key", "left")
                      .select("key", F.greatest(F.lit(0.0), F.col("part") - F.coalesce("filled", F.lit(0))).alias("budget")))
    running = Window.partitionBy("key").orderBy("coarse")
    coarse = (small.groupBy("key", F.floor(F.col("bucket") / FINE).alias("coarse")).agg(F.sum("size").alias("size"))
                   .withColumn("upto", F.sum("size").over(running)).join(budgets, "key"))
    edge = scratch.keep(coarse.where(F.col("upto") > F.col("budget")).groupBy("key")
                              .agg(F.min("coarse").alias("coarse"),
                                   F.min(F.col("upto")).alias("upto"), F.first("budget").alias("budget")), "edge")
    inside = (small.select("key", "bucket", "size", F.floor(F.col("bucket") / FINE).alias("coarse"))
                   .join(edge.select("key", "coarse"), ["key", "coarse"]).groupBy("key", "bucket")
                   .agg(F.sum("size").alias("size")))
    before = (edge.join(inside.groupBy("key").agg(F.sum("size").alias("own")), "key")
                  .select("key", (F.col("budget") - (F.col("upto") - F.col("own"))).alias("budget")))
    fine = _nearest(inside, before).select("key", F.col("cut").alias("fine"))
    # A source without an edge takes all of its smaller documents.
    cuts = scratch.keep(
        targets.join(first.select("key", F.col("cut").alias("large_cut")), "key", "left")
               .join(edge.select("key", "coarse"), "key", "left").join(fine, "key", "left")
               .select("key", "source_size", "target", F.coalesce("large_cut", F.lit(-1)).alias("large_cut"),
                       F.when(F.col("coarse").isNull(), COARSE * FINE)
                        .when(F.col("fine") >= 0, F.col("fine")).otherwise(F.col("coarse") * FINE - 1).alias("small_cut")),
        "cuts")

    whole = F.when(F.col("target") >= F.col("source_size") * repeats, F.lit(repeats)).otherwise(
        F.floor(F.col("target") / F.col("source_size")))
    once_more = ((F.col("target") < F.col("source_size") * repeats)
                 & (F.col("bucket") <= F.when(large, F.col("large_cut")).otherwise(F.col("small_cut"))))
    columns = [c for c in docs.columns if c != "mix"]
    return (docs.select(F.struct(*(F.col(f"`{c}`") for c in columns)).alias("doc"), key.alias("key"),
                        word_count(F.col(text_col)).alias("size"), bucket.alias("bucket"))
                .join(cuts, "key")
                .withColumn("taken", F.coalesce(F.col("size") * (whole + once_more.cast("int")), F.lit(0)).cast("long"))
                .select(*(F.col(f"doc.`{c}`") for c in columns),
                        F.struct("size", "source_size", "target", "taken").alias("mix")))
