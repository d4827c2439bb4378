"""Mart jobs: build, conform, publish, export and incrementally refresh the marts."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from clicklab.config import ExperimentSpec
from clicklab.operators import cleaning, marts
from clicklab.operators import experiments as ex
from clicklab.operators.relational import preview, union_all
from clicklab.operators.staging import stage_assignments, stage_sessions
from clicklab.plans import pipeline
from clicklab.plans.cleaning import write_clean_events
from clicklab.plans.pipeline import work_dir
from clicklab.sources import (
    CatalogWarehouse,
    load_clean_events,
    read_csv,
    read_table,
    write_by_day,
    write_csv,
    write_parquet,
)

OUTCOME_SCHEMA = StructType([
    StructField("experiment_id", StringType()), StructField("user_id", LongType()),
    StructField("variant", StringType()), StructField("exposure_ts", TimestampNTZType()),
    StructField("add_to_cart", IntegerType()), StructField("begin_checkout", IntegerType()),
    StructField("purchased", IntegerType()), StructField("revenue", DoubleType()),
    StructField("events_in_window", LongType()),
    StructField("events_in_exposure_session", LongType()),
    StructField("bounce", IntegerType()), StructField("avg_session_duration_seconds", DoubleType()),
    StructField("retained_7d", IntegerType()),
])


@dataclass(frozen=True)
class MartPaths:
    """Where one pipeline instance keeps its clean events and marts."""

    root: str

    @property
    def clean(self) -> str:
        return f"{self.root}/clean_events"

    @property
    def exposure(self) -> str:
        return f"{self.root}/user_exposure"

    @property
    def outcomes(self) -> str:
        return f"{self.root}/user_outcomes"


def build_exposure_mart(spark: SparkSession, clean_root: str, out: str,
                        spec: ExperimentSpec = ExperimentSpec()) -> DataFrame:
    """Exposure mart from every clean-event day under ``clean_root``.

    Raises if there are no clean event files or no user has an exposure; replaces the
    mart at ``out`` and returns it read back.
    """
    clean = load_clean_events(spark, clean_root)
    write_parquet(marts.user_exposure(clean, spec), out)
    written = spark.read.parquet(out)
    # Checked on the written mart (a file read) rather than by computing it twice.
    if written.isEmpty():
        raise ValueError(f"no user has a '{spec.exposure_event}' event under {clean_root}")
    return written


def build_outcome_mart(spark: SparkSession, clean_root: str, sessions: DataFrame,
                       exposure: DataFrame, out: str,
                       spec: ExperimentSpec = ExperimentSpec()) -> DataFrame:
    """Outcome mart from clean events, staged sessions and the exposure mart."""
    clean = load_clean_events(spark, clean_root)
    write_parquet(marts.user_outcomes(clean, sessions, exposure, spec), out)
    return spark.read.parquet(out)


def _clean_to(spark, root, paths: MartPaths, spec, raw=None, assignments=None):
    raw = raw if raw is not None else read_table(spark, root, "event_log")
    arms = assignments if assignments is not None else stage_assignments(
        read_table(spark, root, "experiment_assignments"),
        default_experiment_id=spec.default_experiment_id)
    write_clean_events(cleaning.clean_events(raw, arms, spec), paths.clean)


def build_user_exposure(spark: SparkSession, root: str, out_root: str | None = None,
                        spec: ExperimentSpec = ExperimentSpec()) -> DataFrame:
    """Clean the raw log by day, then build and write the exposure mart."""
    paths = MartPaths(out_root or work_dir(spark, "marts"))
    _clean_to(spark, root, paths, spec)
    return build_exposure_mart(spark, paths.clean, paths.exposure, spec)


def build_user_outcomes(spark: SparkSession, root: str, out_root: str | None = None,
                        spec: ExperimentSpec = ExperimentSpec()) -> DataFrame:
    """Clean the raw log by day, then build and write both marts; returns outcomes."""
    paths = MartPaths(out_root or work_dir(spark, "marts"))
    _clean_to(spark, root, paths, spec)
    exposure = build_exposure_mart(spark, paths.clean, paths.exposure, spec)
    sessions = stage_sessions(read_table(spark, root, "web_sessions"))
    return build_outcome_mart(spark, paths.clean, sessions, exposure, paths.outcomes, spec)


def conform_marts(exposure: DataFrame, outcomes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Both marts in warehouse form."""
    return marts.conform_exposure(exposure), marts.conform_outcomes(outcomes)


def conform_user_outcomes(spark: SparkSession, root: str, out_root: str | None = None,
                          spec: ExperimentSpec = ExperimentSpec()) -> DataFrame:
    """Write both marts in warehouse form and return the outcomes."""
    paths = MartPaths(out_root or work_dir(spark, "conformed"))
    _, exposure, outcomes = pipeline.marts_from_raw(spark, root, spec)
    for mart, path in zip(conform_marts(exposure, outcomes), (paths.exposure, paths.outcomes)):
        write_parquet(mart, path)
    return spark.read.parquet(paths.outcomes)


def default_warehouse(spark: SparkSession) -> CatalogWarehouse:
    """A database of its own for each publish, so that a later one leaves it alone."""
    location = work_dir(spark, "warehouse")
    return CatalogWarehouse(f"clicklab_marts_{location.rpartition('-')[2]}", location=location)


def publish(exposure: DataFrame, outcomes: DataFrame, warehouse) -> DataFrame:
    """Drop, recreate and load both conformed marts, then read the counts and the
    variant split back from the warehouse."""
    spark = exposure.sparkSession
    exp_c, out_c = conform_marts(exposure, outcomes)
    warehouse.write(exp_c, "user_exposure")
    warehouse.write(out_c, "user_outcomes")
    loaded_exp = warehouse.read(spark, "user_exposure")
    loaded_out = warehouse.read(spark, "user_outcomes")

    def count(df, check):
        return df.agg(F.count(F.lit(1)).alias("n")).select(
            F.lit(check).alias("check"), F.lit(None).cast("string").alias("variant"), "n")
    split = (loaded_out.groupBy("variant").agg(F.count(F.lit(1)).alias("n"))
                       .select(F.lit("variant_split").alias("check"), "variant", "n"))
    return union_all([count(loaded_exp, "user_exposure_rows"),
                      count(loaded_out, "user_outcomes_rows"), split])


def publish_marts(spark: SparkSession, root: str, warehouse=None,
                  spec: ExperimentSpec = ExperimentSpec()) -> DataFrame:
    """Load both conformed marts into the warehouse and report what it holds."""
    _, exposure, outcomes = pipeline.marts_from_raw(spark, root, spec)
    return publish(exposure, outcomes, warehouse or default_warehouse(spark))


def export_user_outcomes_csv(spark: SparkSession, root: str, out: str | None = None,
                             spec: ExperimentSpec = ExperimentSpec()) -> DataFrame:
    """Export the outcome mart as headered CSV and read it back with the mart's types."""
    out = out or work_dir(spark, "user_outcomes_csv")
    write_csv(pipeline.outcomes(spark, root, spec), out)
    return read_csv(spark, out, OUTCOME_SCHEMA)


def preview_user_outcomes(spark: SparkSession, root: str,
                          spec: ExperimentSpec = ExperimentSpec()) -> DataFrame:
    """The five outcome rows with the smallest (exposure_ts, user_id)."""
    return preview(pipeline.outcomes(spark, root, spec), ["exposure_ts", "user_id"], 5)


def experiment_readout_from_raw(spark: SparkSession, root: str, out_root: str | None = None,
                                alpha: float = 0.05,
                                spec: ExperimentSpec = ExperimentSpec()) -> DataFrame:
    """Stage, clean, build both marts (writing each on the way), then report the A/B
    readout of the written outcome mart."""
    from clicklab.plans.staging import run_all_staging
    out_root = out_root or work_dir(spark, "readout")
    staged_root = f"{out_root}/staged"
    run_all_staging(spark, root, staged_root, spec).collect()
    paths = MartPaths(out_root)
    _clean_to(spark, root, paths, spec,
              assignments=spark.read.parquet(f"{staged_root}/experiment_assignments"))
    exposure = build_exposure_mart(spark, paths.clean, paths.exposure, spec)
    outcomes = build_outcome_mart(spark, paths.clean, spark.read.parquet(f"{staged_root}/sessions"),
                                  exposure, paths.outcomes, spec)
    return ex.ab_test_report(outcomes, alpha, spec)


def build_marts_from_events(spark: SparkSession, raw_events: DataFrame, assignments: DataFrame,
                            sessions: DataFrame, paths: MartPaths,
                            spec: ExperimentSpec = ExperimentSpec()) -> DataFrame:
    """Full build from given raw events: clean by day, then both marts."""
    _clean_to(spark, None, paths, spec, raw=raw_events, assignments=assignments)
    exposure = build_exposure_mart(spark, paths.clean, paths.exposure, spec)
    return build_outcome_mart(spark, paths.clean, sessions, exposure, paths.outcomes, spec)


def refresh_marts(spark: SparkSession, late_raw: DataFrame, assignments: DataFrame,
                  sessions: DataFrame, paths: MartPaths, cutoff: str,
                  spec: ExperimentSpec = ExperimentSpec()) -> DataFrame:
    """Fold raw rows received at or after ``cutoff`` into clean events and both marts.

    * Clean events: only the days the late rows touch are rewritten, each in full
      (stored rows received before the cutoff plus the late rows), by dynamic
      partition overwrite. Rows received after the cutoff are replaced, not added, so
      a second refresh with the same cutoff changes nothing.
    * Exposure: for the users the late rows touch, the first exposure is re-derived
      from the late rows and the stored exposure's own day only (an earlier exposure
      can only come from a late row).
    * Outcomes: window measures are recomputed from the days the changed users'
      windows cover; the exposure-session count, which spans any time, comes from a
      narrow scan of (user_id, session_id).
    * Both marts are merged (old rows of changed users replaced); other users' rows
      are copied unchanged. Results are checkpointed to the shared checkpoint folder
      before a table they were read from is replaced.
    """
    cut = F.lit(cutoff).cast("timestamp_ntz")
    late = cleaning.clean_events(late_raw.where(F.col("received_ts") >= cut), assignments, spec)
    late = late.checkpoint(eager=True)
    days = [r["dt"] for r in late.select("dt").distinct().collect()]   # bounded by the calendar
    if days:
        kept = (load_clean_events(spark, paths.clean)
                .where(F.col("dt").isin(days) & (F.col("received_ts") < cut))
                .select(*cleaning.CLEAN_EVENT_COLUMNS))
        rewritten = kept.unionByName(late.select(*cleaning.CLEAN_EVENT_COLUMNS)).checkpoint(eager=True)
        write_by_day(rewritten, paths.clean)

    changed = late.select("user_id").distinct().checkpoint(eager=True)
    clean = load_clean_events(spark, paths.clean).select(*cleaning.CLEAN_EVENT_COLUMNS)
    old_exp = spark.read.parquet(paths.exposure).join(changed, "user_id", "left_semi")
    exp_days = [r["d"] for r in old_exp.select(F.to_date("exposure_ts").alias("d"))
                .distinct().collect()]                                  # bounded by the calendar
    around_old = (clean.where(F.col("dt").isin(exp_days))
                       .join(old_exp.select("user_id"), "user_id", "left_semi"))
    exp_changed = marts.first_of(marts.exposure_candidates(late, spec)
                                 .unionByName(marts.exposure_candidates(around_old, spec))
                                 ).checkpoint(eager=True)

    span = max(spec.window_days, spec.retention_day + 1)
    win_days = [r["d"] for r in exp_changed.select(F.explode(F.sequence(
        F.to_date("exposure_ts"), F.date_add(F.to_date("exposure_ts"), span))).alias("d"))
        .distinct().collect()]                                          # bounded by the calendar
    history = (clean.where(F.col("dt").isin(win_days))
                    .join(exp_changed.select("user_id"), "user_id", "left_semi"))
    in_session = (clean.select("user_id", "session_id")
                       .join(exp_changed.select("user_id", F.col("exposure_session_id")
                                                .alias("session_id")),
                             ["user_id", "session_id"], "left_semi")
                       .groupBy("user_id").agg(F.count(F.lit(1)).alias("_ees")))
    out_changed = (marts.user_outcomes(history,
                                       sessions.join(changed, "user_id", "left_semi"),
                                       exp_changed, spec)
                   .join(in_session, "user_id", "left")
                   .withColumn("events_in_exposure_session",
                               F.coalesce("_ees", F.lit(0)).cast("bigint"))
                   .withColumn("bounce", (F.col("events_in_exposure_session") <= 1).cast("int"))
                   .drop("_ees"))

    def merge(path: str, fresh: DataFrame) -> DataFrame:
        old = spark.read.parquet(path)
        merged = (old.join(changed, "user_id", "left_anti")
                     .unionByName(fresh.select(*old.columns))).checkpoint(eager=True)
        write_parquet(merged, path)
        return spark.read.parquet(path).select(*fresh.columns)

    merge(paths.exposure, exp_changed)
    return merge(paths.outcomes, out_changed.select(*marts.OUTCOME_COLUMNS))
