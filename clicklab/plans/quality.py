"""Quality checks over the raw landing zone."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklab.functions import to_id
from clicklab.operators import quality as q
from clicklab.operators.relational import row_counts, union_all
from clicklab.sources import RAW_TABLES, read_table


def _t(spark, root, name):
    return read_table(spark, root, name)


def orphan_event_users(spark: SparkSession, root: str) -> DataFrame:
    """Raw events whose user is missing or unknown."""
    return q.orphan_event_users(_t(spark, root, "event_log"), _t(spark, root, "shop_users"))


def orphan_event_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Raw events whose session is missing or unknown."""
    return q.orphan_event_sessions(_t(spark, root, "event_log"), _t(spark, root, "web_sessions"))


def orphan_event_products(spark: SparkSession, root: str) -> DataFrame:
    """Raw events naming a product the catalogue lacks."""
    return q.orphan_event_products(_t(spark, root, "event_log"),
                                   _t(spark, root, "catalog_products"))


def orphan_session_users(spark: SparkSession, root: str) -> DataFrame:
    """Sessions whose owner is missing or unknown."""
    return q.orphan_session_users(_t(spark, root, "web_sessions"), _t(spark, root, "shop_users"))


def orphan_assignment_users(spark: SparkSession, root: str) -> DataFrame:
    """Assignment rows whose user is unreadable or unknown."""
    return q.orphan_assignment_users(_t(spark, root, "experiment_assignments"),
                                     _t(spark, root, "shop_users"))


def events_outside_session(spark: SparkSession, root: str) -> DataFrame:
    """Raw events stamped outside their session's bounds."""
    return q.events_outside_session(_t(spark, root, "event_log"), _t(spark, root, "web_sessions"))


def purchases_missing_fields(spark: SparkSession, root: str) -> DataFrame:
    """Raw purchases lacking price, quantity or discount."""
    return q.purchases_missing_fields(_t(spark, root, "event_log"))


def non_purchases_with_fields(spark: SparkSession, root: str) -> DataFrame:
    """Raw non-purchases carrying price, quantity or discount."""
    return q.non_purchases_with_fields(_t(spark, root, "event_log"))


def users_with_conflicting_variants(spark: SparkSession, root: str) -> DataFrame:
    """Users whose assignment rows disagree on the arm."""
    return q.users_with_conflicting_variants(_t(spark, root, "experiment_assignments"))


def duplicate_keys(spark: SparkSession, root: str) -> DataFrame:
    """Primary-key values held by more than one raw row, per table."""
    users, products = _t(spark, root, "shop_users"), _t(spark, root, "catalog_products")
    sessions, events = _t(spark, root, "web_sessions"), _t(spark, root, "event_log")
    arms = _t(spark, root, "experiment_assignments")
    uid = to_id("user_id", arms.schema["user_id"].dataType)
    arm_key = F.when(F.col("experiment_name").isNotNull() & uid.isNotNull(),
                     F.concat(F.col("experiment_name"), F.lit("|"), uid.cast("string")))
    return union_all([
        q.duplicate_keys(users, F.col("user_id").cast("string"), "shop_users"),
        q.duplicate_keys(products, F.col("product_id").cast("string"), "catalog_products"),
        q.duplicate_keys(sessions, F.col("session_id").cast("string"), "web_sessions"),
        q.duplicate_keys(events, F.col("event_id").cast("string"), "event_log"),
        q.duplicate_keys(arms, arm_key, "experiment_assignments"),
    ])


def _five(spark, root):
    return (_t(spark, root, "shop_users"), _t(spark, root, "catalog_products"),
            _t(spark, root, "web_sessions"), _t(spark, root, "event_log"),
            _t(spark, root, "experiment_assignments"))


def null_violations(spark: SparkSession, root: str) -> DataFrame:
    """Missing values per required raw column, after lenient casts."""
    return q.null_violations(*_five(spark, root))


def check_violations(spark: SparkSession, root: str) -> DataFrame:
    """Rows breaking each value rule of the warehouse schema."""
    return q.check_violations(*_five(spark, root))


def raw_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Row count of every raw table."""
    return row_counts({name: _t(spark, root, name) for name in RAW_TABLES})


def validate_raw_data(spark: SparkSession, root: str) -> DataFrame:
    """The raw-data validator: four table sizes and six broken-event counts."""
    return q.validate_raw(_t(spark, root, "shop_users"), _t(spark, root, "catalog_products"),
                          _t(spark, root, "web_sessions"), _t(spark, root, "event_log"))
