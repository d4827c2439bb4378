"""Active users over any range of days, from one small stored summary per day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# A summary has 2 ** SKETCH_BITS registers: 16 KB, and a standard error of 0.65 percent.
SKETCH_BITS = 14


def add_daily_users(clean: DataFrame, path: str) -> None:
    """Add the users of ``clean`` events to the summaries stored under ``path``, by day.

    A day may get several summaries, which are merged when read. Late events therefore only
    add a file to their own day, and adding the same events twice changes nothing.
    """
    (clean.groupBy("dt").agg(F.hll_sketch_agg("user_id", F.lit(SKETCH_BITS)).alias("users"))
          .write.mode("append").partitionBy("dt").parquet(path))


def rolling_active_users(spark: SparkSession, path: str, windows: tuple[int, ...] = (7, 28)) -> DataFrame:
    """Estimated users of the ``window_days`` days up to each stored day, for every length in
    ``windows``. Only the summaries are read."""
    daily = (spark.read.schema("users binary, dt date").parquet(path)
                  .groupBy("dt").agg(F.hll_union_agg("users").alias("users")))
    reach = F.explode(F.array(*map(F.lit, windows)))
    shared = (daily.withColumn("window_days", reach)
                   .withColumn("day", F.explode(F.sequence("dt", F.date_add("dt", F.col("window_days") - 1)))))
    return (shared.groupBy("day", "window_days").agg(F.hll_union_agg("users").alias("users"))
                  .join(daily.select(F.col("dt").alias("day")), "day", "left_semi")
                  .select(F.col("day").alias("dt"), "window_days", F.hll_sketch_estimate("users").cast("double").alias("approx_active_users")))
