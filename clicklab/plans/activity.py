"""Activity reports over the clean clickstream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklab.config import ExperimentSpec
from clicklab.operators import activity as act
from clicklab.operators import journeys, related, sketches
from clicklab.plans import pipeline
from clicklab.sources import read_table
from clicklab.sources.scratch import work_dir


def event_name_mix(spark: SparkSession, root: str, spec: ExperimentSpec = ExperimentSpec()) -> DataFrame:
    """Rows and distinct users per normalised event name."""
    return act.event_name_mix(pipeline.clean_events(spark, root, spec))


def event_name_normalization_map(spark: SparkSession, root: str,
                                 spec: ExperimentSpec = ExperimentSpec()) -> DataFrame:
    """Raw event spellings, their normalised names and counts."""
    return act.event_name_normalization_map(read_table(spark, root, "event_log"), spec.aliases)


def product_event_counts(spark: SparkSession, root: str,
                         spec: ExperimentSpec = ExperimentSpec()) -> DataFrame:
    """Per-product views, cart adds, checkouts, purchases and units."""
    return act.product_event_counts(pipeline.clean_events(spark, root, spec), spec)


def top_viewed_products(spark: SparkSession, root: str,
                        spec: ExperimentSpec = ExperimentSpec()) -> DataFrame:
    """The 20 most viewed products."""
    return act.top_viewed_products(pipeline.clean_events(spark, root, spec), 20,
                                   spec.exposure_event)


def top_active_users(spark: SparkSession, root: str,
                     spec: ExperimentSpec = ExperimentSpec()) -> DataFrame:
    """The 20 users with the most clean events."""
    return act.top_active_users(pipeline.clean_events(spark, root, spec), 20)


def daily_active_users(spark: SparkSession, root: str,
                       spec: ExperimentSpec = ExperimentSpec()) -> DataFrame:
    """Distinct active users and events per day."""
    return act.daily_active_users(pipeline.clean_events(spark, root, spec))


def approx_daily_active_users(spark: SparkSession, root: str,
                              spec: ExperimentSpec = ExperimentSpec()) -> DataFrame:
    """Estimated distinct active users per day."""
    return act.approx_daily_active_users(pipeline.clean_events(spark, root, spec))


def approx_distinct_products_viewed(spark: SparkSession, root: str,
                                    spec: ExperimentSpec = ExperimentSpec()) -> DataFrame:
    """Estimated distinct viewed products per variant."""
    return act.approx_distinct_products_viewed(pipeline.clean_events(spark, root, spec),
                                               view_event=spec.exposure_event)


def late_arrival_by_day(spark: SparkSession, root: str, threshold_seconds: float = 3600.0,
                        spec: ExperimentSpec = ExperimentSpec()) -> DataFrame:
    """Late events and the longest delay per event day."""
    return act.late_arrival_by_day(pipeline.clean_events(spark, root, spec), threshold_seconds)


def search_query_lengths(spark: SparkSession, root: str,
                         spec: ExperimentSpec = ExperimentSpec()) -> DataFrame:
    """Searches per variant and query length."""
    return act.search_query_lengths(pipeline.clean_events(spark, root, spec))


def sessionize_events(spark: SparkSession, root: str, gap_minutes: int = 30,
                      spec: ExperimentSpec = ExperimentSpec()) -> DataFrame:
    """Activity sessions per user with a 30-minute inactivity gap."""
    clean = pipeline.clean_events(spark, root, spec, materialize=True,
                                  columns=("user_id", "session_id", "event_ts"))
    return act.sessionize(clean, gap_minutes)


def session_event_flow(spark: SparkSession, root: str,
                       spec: ExperimentSpec = ExperimentSpec()) -> DataFrame:
    """Which event follows which within a session, per variant."""
    return journeys.session_event_flow(pipeline.clean_events(spark, root, spec))


def search_attributed_revenue(spark: SparkSession, root: str,
                              spec: ExperimentSpec = ExperimentSpec()) -> DataFrame:
    """Purchases and revenue credited to the last search before them. The few rows it needs
    are written once, since searches and purchases are counted apart."""
    events = journeys.searches_and_purchases(pipeline.clean_events(spark, root, spec), spec)
    return journeys.search_attributed_revenue(pipeline.snapshot(events, "searches_and_purchases"))


def related_products(spark: SparkSession, root: str,
                     spec: ExperimentSpec = ExperimentSpec()) -> DataFrame:
    """For every viewed product, the ten most often viewed in the same session."""
    clean = pipeline.clean_events(spark, root, spec)
    views = pipeline.snapshot(
        clean.where((F.col("event_name") == F.lit(spec.exposure_event)) & F.col("product_id").isNotNull())
             .select("session_id", "product_id").distinct(), "viewed_products")
    return related.related_products(views, pipeline.snapshot(related.session_blocks(views), "product_blocks"))


def rolling_active_users(spark: SparkSession, root: str, out: str | None = None,
                         spec: ExperimentSpec = ExperimentSpec()) -> DataFrame:
    """Weekly and monthly active users for every day. The days' summaries are stored under
    ``out``, where ``sketches.add_daily_users`` brings them up to date with later events."""
    out = out or work_dir(spark, "daily_users")
    sketches.add_daily_users(pipeline.clean_events(spark, root, spec), out)
    return sketches.rolling_active_users(spark, out)
