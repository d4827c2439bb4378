"""Experiment marts: first exposure per user and per-user outcomes.

Every exchange here is keyed on ``user_id``. Aggregates are algebraic (min, max, sum,
count), so each one is partially computed before its shuffle and per-user state stays
constant however many events a user has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicklab.config import ExperimentSpec
from clicklab.functions import add_days, to_id
from clicklab.operators.skew import HOT_KEY_ROWS, salted_join

EXPOSURE_COLUMNS = ("experiment_id", "user_id", "variant", "exposure_ts",
                    "exposure_session_id")

OUTCOME_COLUMNS = ("experiment_id", "user_id", "variant", "exposure_ts", "add_to_cart",
                   "begin_checkout", "purchased", "revenue", "events_in_window",
                   "events_in_exposure_session", "bounce", "avg_session_duration_seconds",
                   "retained_7d")


def exposure_candidates(clean: DataFrame, spec: ExperimentSpec = ExperimentSpec()) -> DataFrame:
    """Exposure events as ordered candidates: (user_id, ``first`` struct) where the
    struct sorts by time, then integer event id (NULL last), then session."""
    eid = to_id("event_id", clean.schema["event_id"].dataType)
    return (clean.where(F.col("event_name") == F.lit(spec.exposure_event))
                 .select("user_id", F.struct(
                     F.col("event_ts").alias("ts"),
                     eid.isNull().alias("eid_null"),
                     eid.alias("eid"),
                     F.col("session_id").alias("sid"),
                     F.col("variant").alias("variant"),
                     F.col("experiment_id").alias("experiment_id")).alias("first")))


def first_of(candidates: DataFrame, keep_order: bool = False) -> DataFrame:
    """The smallest candidate per user, as exposure mart columns (plus the ordering
    struct when ``keep_order``, so later candidates can be merged in)."""
    first = (candidates.groupBy("user_id").agg(F.min("first").alias("first")))
    cols = [F.col("first.experiment_id").alias("experiment_id"), "user_id",
            F.col("first.variant").alias("variant"), F.col("first.ts").alias("exposure_ts"),
            F.col("first.sid").cast("bigint").alias("exposure_session_id")]
    return first.select(*cols, *(["first"] if keep_order else []))


def user_exposure(clean: DataFrame, spec: ExperimentSpec = ExperimentSpec()) -> DataFrame:
    """Each user's first exposure event, with its session, variant and experiment id.

    Ties on ``event_ts`` go to the smallest integer event id, then the smallest session.
    A min over a struct reduces before the shuffle, so a user with millions of
    exposures sends one row per map task.
    """
    return first_of(exposure_candidates(clean, spec))


def user_outcomes(clean: DataFrame, sessions: DataFrame, exposure: DataFrame,
                  spec: ExperimentSpec = ExperimentSpec(),
                  hot_key_rows: int = HOT_KEY_ROWS) -> DataFrame:
    """The 13-column outcome mart, one row per exposed user.

    One join of events to exposure feeds one conditional aggregate for all the
    event-based outcomes (funnel flags, revenue, window and session counts, retention);
    sessions starting in the window are averaged in a second, smaller join. Both joins
    spread hot users over sub-keys (see :mod:`clicklab.operators.skew`).
    """
    t0 = F.col("exposure_ts")
    w_end = add_days(t0, spec.window_days)
    r_start = add_days(t0, spec.retention_day)
    r_end = add_days(t0, spec.retention_day + 1)
    ts = F.col("event_ts")
    in_w = (ts >= t0) & (ts < w_end)

    def flag(name: str):
        return F.max(F.when(in_w & (F.col("event_name") == F.lit(name)), 1).otherwise(0))

    ev = clean.select("user_id", "event_id", "session_id", "event_name", "event_ts",
                      "net_revenue")
    # One projection of the exposure mart for every consumer, so its aggregation is
    # planned once and its shuffle reused.
    exp = exposure.select("user_id", "experiment_id", "variant", "exposure_ts",
                          "exposure_session_id")
    joined = salted_join(ev, exp, "user_id", min_rows=hot_key_rows,
                         salt_cols=["event_id", "event_ts", "session_id"])
    # Only fixed-width values are aggregated, so the per-user aggregate is a hash
    # aggregate with partial aggregation before its shuffle.
    per_user = joined.groupBy("user_id").agg(
        flag(spec.cart_event).alias("add_to_cart"),
        flag(spec.checkout_event).alias("begin_checkout"),
        flag(spec.purchase_event).alias("purchased"),
        F.sum(F.when(in_w, F.col("net_revenue"))).alias("revenue"),
        F.count_if(in_w).alias("events_in_window"),
        F.count_if(F.col("session_id") == F.col("exposure_session_id"))
         .alias("events_in_exposure_session"),
        F.max(F.when((ts >= r_start) & (ts < r_end), 1).otherwise(0)).alias("retained_7d"),
    )

    ss = sessions.select("user_id", "session_id", "session_start_ts",
                         "session_duration_seconds")
    s_in_w = ((F.col("session_start_ts") >= t0) & (F.col("session_start_ts") < w_end))
    dur = (salted_join(ss, exp, "user_id", min_rows=hot_key_rows,
                       salt_cols=["session_id", "session_start_ts"])
           .where(s_in_w)
           .groupBy("user_id")
           .agg(F.avg("session_duration_seconds").alias("avg_session_duration_seconds")))

    # Every exposed user has at least the exposure event itself, so per_user holds the
    # whole population; all three inputs are partitioned by user_id.
    out = (exp.join(per_user, "user_id", "left")
              .join(dur, "user_id", "left"))
    return out.select(
        "experiment_id", "user_id", "variant", "exposure_ts",
        F.coalesce("add_to_cart", F.lit(0)).cast("int").alias("add_to_cart"),
        F.coalesce("begin_checkout", F.lit(0)).cast("int").alias("begin_checkout"),
        F.coalesce("purchased", F.lit(0)).cast("int").alias("purchased"),
        F.coalesce("revenue", F.lit(0.0)).cast("double").alias("revenue"),
        F.coalesce("events_in_window", F.lit(0)).cast("bigint").alias("events_in_window"),
        F.coalesce("events_in_exposure_session", F.lit(0)).cast("bigint")
         .alias("events_in_exposure_session"),
        (F.coalesce("events_in_exposure_session", F.lit(0)) <= 1).cast("int").alias("bounce"),
        F.col("avg_session_duration_seconds").cast("double"),
        F.coalesce("retained_7d", F.lit(0)).cast("int").alias("retained_7d"),
    )


def conform_outcomes(outcomes: DataFrame) -> DataFrame:
    """Warehouse form: rows without a user dropped, integer flags with NULL as 0, NULL
    revenue and mean duration as 0.0."""
    flags = ["add_to_cart", "begin_checkout", "purchased", "bounce", "retained_7d"]
    return (outcomes.where(F.col("user_id").isNotNull())
                    .withColumns({c: F.coalesce(F.col(c).try_cast("int"), F.lit(0))
                                  for c in flags})
                    .withColumns({c: F.coalesce(F.col(c).cast("double"), F.lit(0.0))
                                  for c in ("revenue", "avg_session_duration_seconds")})
                    .select(*OUTCOME_COLUMNS))


def conform_exposure(exposure: DataFrame) -> DataFrame:
    """Warehouse form of the exposure mart: no rows without a user, bigint session id."""
    return (exposure.where(F.col("user_id").isNotNull())
                    .withColumn("exposure_session_id",
                                F.col("exposure_session_id").try_cast("bigint"))
                    .select(*EXPOSURE_COLUMNS))
