"""Lazy builders shared by the jobs: staged tables, clean events and the two marts."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from clicklab.config import ExperimentSpec
from clicklab.operators import cleaning, marts, staging
from clicklab.sources import read_table
from clicklab.sources.scratch import work_dir


@dataclass(frozen=True)
class Staged:
    users: DataFrame
    products: DataFrame
    assignments: DataFrame
    sessions: DataFrame


def staged(spark: SparkSession, root: str, spec: ExperimentSpec = ExperimentSpec()) -> Staged:
    """The four staged tables, lazily."""
    return Staged(
        users=staging.stage_users(read_table(spark, root, "shop_users")),
        products=staging.stage_products(read_table(spark, root, "catalog_products")),
        assignments=staging.stage_assignments(read_table(spark, root, "experiment_assignments"),
                                              default_experiment_id=spec.default_experiment_id),
        sessions=staging.stage_sessions(read_table(spark, root, "web_sessions")),
    )


# Clean-event columns the marts and readouts read; the JSON payload and the raw
# money fields stay out of the per-query snapshot.
MART_COLUMNS = ("event_id", "event_ts", "user_id", "session_id", "product_id", "event_name",
                "quantity", "variant", "experiment_id", "dt", "net_revenue")


def spread(df: DataFrame, key: str) -> DataFrame:
    """Spread rows over the cores when a scan yields fewer partitions than cores.

    Text parsing is CPU-bound; a landing zone of a few large single-row-group files
    would otherwise parse on a few threads. Rows are hash-partitioned on ``key`` so a
    retried task sees the same rows. On a cluster, scan partitions far outnumber
    cores and this is a no-op.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores, key) if df.rdd.getNumPartitions() < cores else df


def clean_events(spark: SparkSession, root: str, spec: ExperimentSpec = ExperimentSpec(),
                 materialize: bool = False, columns: tuple[str, ...] | None = None) -> DataFrame:
    """Clean events from the raw log and the staged assignments.

    Lazy by default. With ``materialize`` the rows (``columns`` only, if given) are
    written once as Parquet under the shared checkpoint folder and read back, so a
    plan that consumes them several times (exposure, windows, hot keys) scans a
    column-pruned table instead of re-running the casts and the assignment join for
    each consumer.
    """
    arms = staging.stage_assignments(read_table(spark, root, "experiment_assignments"),
                                     default_experiment_id=spec.default_experiment_id)
    clean = cleaning.clean_events(spread(read_table(spark, root, "event_log"), "event_id"), arms, spec)
    if columns:
        clean = clean.select(*columns)
    if not materialize:
        return clean
    return snapshot(clean, "clean_events_snapshot")


def exposure(spark: SparkSession, root: str, spec: ExperimentSpec = ExperimentSpec(),
             clean: DataFrame | None = None) -> DataFrame:
    clean = clean if clean is not None else clean_events(spark, root, spec)
    return marts.user_exposure(clean, spec)


def snapshot(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once under the shared checkpoint folder and read it back, so every
    later consumer scans a file instead of recomputing (and re-shuffling) it."""
    path = work_dir(df.sparkSession, name)
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def exposed_events(spark: SparkSession, root: str, spec: ExperimentSpec = ExperimentSpec()):
    """(clean events, exposure mart), both materialized, for jobs that join the two."""
    clean = clean_events(spark, root, spec, materialize=True, columns=MART_COLUMNS)
    return clean, snapshot(marts.user_exposure(clean, spec), "exposure_snapshot")


def marts_from_raw(spark: SparkSession, root: str, spec: ExperimentSpec = ExperimentSpec()):
    """(clean events, exposure mart, outcome mart) from the raw tables; clean events
    are materialized once, the marts stay lazy."""
    clean, exp = exposed_events(spark, root, spec)
    sessions = staging.stage_sessions(read_table(spark, root, "web_sessions"))
    return clean, exp, marts.user_outcomes(clean, sessions, exp, spec)


def outcomes(spark: SparkSession, root: str, spec: ExperimentSpec = ExperimentSpec()) -> DataFrame:
    """The outcome mart built lazily from the raw tables."""
    return marts_from_raw(spark, root, spec)[2]
