"""Raw event log -> clean events, plus the quarantine and the deduplicated raw log."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clicklab.config import ExperimentSpec
from clicklab.functions import (
    event_day,
    net_revenue,
    normalize_event_name,
    to_id,
    to_int,
    to_number,
    to_ts,
)
from clicklab.operators.relational import map_columns

RAW_EVENT_COLUMNS = ("event_id", "event_ts", "user_id", "session_id", "product_id",
                     "event_type", "price_paid", "quantity", "discount_amount",
                     "properties", "received_ts")

CLEAN_EVENT_COLUMNS = ("event_id", "event_ts", "user_id", "session_id", "product_id",
                       "event_name", "price_paid", "quantity", "discount_amount",
                       "properties", "received_ts", "variant", "experiment_id", "dt",
                       "net_revenue")


def _dtype(df: DataFrame, c: str):
    return df.schema[c].dataType


def typed_events(raw: DataFrame, spec: ExperimentSpec = ExperimentSpec(),
                 mapping: Mapping[str, str] | None = None) -> DataFrame:
    """Raw events with lenient casts and normalised names; no row dropped yet."""
    df = map_columns(raw, mapping)
    if "event_name" in df.columns and "event_type" not in df.columns:
        df = df.withColumnRenamed("event_name", "event_type")
    for c in ("price_paid", "quantity", "discount_amount", "properties", "product_id"):
        if c not in df.columns:
            df = df.withColumn(c, F.lit(None).cast("string"))
    if "received_ts" not in df.columns:
        df = df.withColumn("received_ts", F.lit(None).cast("timestamp_ntz"))
    return df.select(
        F.col("event_id").cast("string").alias("event_id"),
        to_ts("event_ts", _dtype(df, "event_ts")).alias("event_ts"),
        to_id("user_id", _dtype(df, "user_id")).alias("user_id"),
        to_id("session_id", _dtype(df, "session_id")).alias("session_id"),
        to_id("product_id", _dtype(df, "product_id")).alias("product_id"),
        normalize_event_name("event_type", spec.aliases).alias("event_name"),
        to_number("price_paid", _dtype(df, "price_paid")).alias("price_paid"),
        to_int("quantity", _dtype(df, "quantity")).alias("quantity"),
        to_number("discount_amount", _dtype(df, "discount_amount")).alias("discount_amount"),
        F.col("properties").cast("string").alias("properties"),
        F.col("received_ts").cast("timestamp_ntz").alias("received_ts"),
    )


def clean_events(raw: DataFrame, staged_assignments: DataFrame,
                 spec: ExperimentSpec = ExperimentSpec(),
                 mapping: Mapping[str, str] | None = None) -> DataFrame:
    """Typed clean events with the user's variant, the day and net revenue.

    Rows lacking a readable time, user or session are dropped (see
    :func:`quarantine_events`); repeats stay. NULL price becomes 0 and NULL quantity 1.
    The assignment join is a left equi-join on ``user_id``; adaptive execution picks
    broadcast or shuffle from the measured size of the staged assignments and splits
    a skewed user's partition.
    """
    ev = (typed_events(raw, spec, mapping)
          .where(F.col("event_ts").isNotNull() & F.col("user_id").isNotNull()
                 & F.col("session_id").isNotNull())
          .withColumn("price_paid", F.coalesce("price_paid", F.lit(0.0)))
          .withColumn("quantity", F.coalesce("quantity", F.lit(1))))
    arms = staged_assignments.select("user_id", "variant", "experiment_id")
    out = (ev.join(arms, "user_id", "left")
             .withColumn("dt", event_day("event_ts"))
             .withColumn("net_revenue", net_revenue("event_name", "price_paid", "quantity",
                                                    "discount_amount", spec.purchase_event)))
    return out.select(*CLEAN_EVENT_COLUMNS)


def quarantine_events(raw: DataFrame, spec: ExperimentSpec = ExperimentSpec(),
                      mapping: Mapping[str, str] | None = None) -> DataFrame:
    """Raw rows that :func:`clean_events` drops, with the first failing reason.

    Together with the clean events every raw row lands exactly once.
    """
    df = map_columns(raw, mapping)
    ts = to_ts("event_ts", _dtype(df, "event_ts"))
    uid = to_id("user_id", _dtype(df, "user_id"))
    sid = to_id("session_id", _dtype(df, "session_id"))
    reason = (F.when(ts.isNull(), F.lit("missing_event_ts"))
               .when(uid.isNull(), F.lit("missing_user_id"))
               .when(sid.isNull(), F.lit("missing_session_id")))
    return (df.select(F.col("event_id").cast("string").alias("event_id"),
                      F.col("event_ts").cast("string").alias("event_ts"),
                      F.col("user_id").cast("string").alias("user_id"),
                      F.col("session_id").cast("string").alias("session_id"),
                      reason.alias("reason"))
              .where(F.col("reason").isNotNull()))


def deduplicate_event_log(raw: DataFrame) -> DataFrame:
    """One row per exact ``event_id`` text: the earliest ``received_ts``, then the other
    columns in table order as text ascending with NULL last. Idempotent.

    Rows are first dealt into even parts, whatever the size of the files: each part is
    sorted, and keeps one row per id, before the rows of an id meet.
    """
    order = [F.asc_nulls_last("received_ts")] + [
        F.asc_nulls_last(F.col(c).cast("string")) for c in raw.columns
        if c not in ("event_id", "received_ts")]
    w = Window.partitionBy("event_id").orderBy(*order)
    return (raw.hint("rebalance", *raw.columns).withColumn("_rn", F.row_number().over(w))
               .where(F.col("_rn") == 1).drop("_rn"))
