"""Staging: type the raw dimension and fact tables without changing their content.

Staging keeps repeated rows (it does not deduplicate) except for assignments, where
the experiment needs exactly one arm per user.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicklab.config import DEFAULT_EXPERIMENT_ID
from clicklab.functions import clean_label, duration_seconds, to_id, to_number, to_ts
from clicklab.operators.relational import (
    drop_null_keys,
    map_columns,
    require_columns,
    with_default,
)


def _typed(df: DataFrame, name: str, kind: str):
    dtype = df.schema[name].dataType
    if kind == "id":
        return to_id(name, dtype).alias(name)
    if kind == "ts":
        return to_ts(name, dtype).alias(name)
    if kind == "double":
        return to_number(name, dtype).alias(name)
    if kind == "bool":
        return F.col(name).try_cast("boolean").alias(name)
    return F.col(name).cast("string").alias(name)


def _stage(df: DataFrame, spec: Mapping[str, str], key: str) -> DataFrame:
    cols = [_typed(df, c, kind) if c in df.columns else F.lit(None).cast(
        {"id": "bigint", "ts": "timestamp_ntz", "double": "double", "bool": "boolean"}
        .get(kind, "string")).alias(c) for c, kind in spec.items()]
    return drop_null_keys(df.select(*cols), [key])


USERS = {"user_id": "id", "signup_ts": "ts", "country": "str", "device_type": "str",
         "is_new_user": "bool"}
PRODUCTS = {"product_id": "id", "category": "str", "base_price": "double"}
SESSIONS = {"session_id": "id", "user_id": "id", "session_start_ts": "ts",
            "session_end_ts": "ts", "device_type": "str"}


def stage_users(raw: DataFrame, mapping: Mapping[str, str] | None = None) -> DataFrame:
    """Typed users; rows without a user id dropped; no trimming and no deduplication."""
    return _stage(map_columns(raw, mapping), USERS, "user_id")


def stage_products(raw: DataFrame, mapping: Mapping[str, str] | None = None) -> DataFrame:
    """Typed products; rows without an id dropped; NULL and negative prices kept."""
    return _stage(map_columns(raw, mapping), PRODUCTS, "product_id")


def stage_sessions(raw: DataFrame, mapping: Mapping[str, str] | None = None) -> DataFrame:
    """Typed sessions plus ``session_duration_seconds`` (NULL if a bound is NULL,
    negative when the end precedes the start); sessions of unknown users are kept."""
    out = _stage(map_columns(raw, mapping), SESSIONS, "session_id")
    return out.withColumn("session_duration_seconds",
                          duration_seconds("session_start_ts", "session_end_ts"))


def cast_assignments(raw: DataFrame, mapping: Mapping[str, str] | None = None,
                     default_experiment_id: str = DEFAULT_EXPERIMENT_ID) -> DataFrame:
    """Assignment rows with lenient casts, before choosing one row per user.

    user_id: a whole number or NULL; variant: outer white space removed, case kept,
    empty is NULL; assignment_ts: date-time or bare date (midnight), else NULL.
    """
    df = map_columns(raw, mapping)
    require_columns(df, ["user_id", "variant"], "experiment assignments")
    df = with_default(df, "experiment_name", None)
    df = with_default(df, "assignment_ts", None)
    df = with_default(df, "experiment_id", default_experiment_id)
    return df.select(
        F.col("experiment_name").cast("string").alias("experiment_name"),
        to_id("user_id", df.schema["user_id"].dataType).alias("user_id"),
        clean_label("variant").alias("variant"),
        to_ts("assignment_ts", df.schema["assignment_ts"].dataType, date_only=True)
        .alias("assignment_ts"),
        F.col("experiment_id").cast("string").alias("experiment_id"),
    )


def stage_assignments(raw: DataFrame, mapping: Mapping[str, str] | None = None,
                      default_experiment_id: str = DEFAULT_EXPERIMENT_ID) -> DataFrame:
    """One assignment per user: earliest ``assignment_ts`` (NULL last), then variant
    ascending (NULL last). Rows whose id is unreadable are dropped."""
    cast = drop_null_keys(cast_assignments(raw, mapping, default_experiment_id), ["user_id"])
    # An aggregate, unlike a window, tells the optimizer that user_id is unique: a query
    # that joins the assignments and doesn't use them then drops the join.
    order = [c for name in ("assignment_ts", "variant", "experiment_name", "experiment_id")
             for c in (F.col(name).isNull().alias(f"no_{name}"), F.col(name))]
    return (cast.groupBy("user_id").agg(F.min(F.struct(*order)).alias("first"))
                .select("first.experiment_name", "user_id", "first.variant", "first.assignment_ts", "first.experiment_id"))


def flag_new_users(users: DataFrame, start: str = "2025-09-01 00:00:00", days: int = 30) -> DataFrame:
    """One row per user: earliest non-NULL signup and whether it falls on or before
    ``start + days`` (24-hour days); NULL when the signup is unknown."""
    from clicklab.functions import add_days
    limit = add_days(F.lit(start).cast("timestamp_ntz"), days)
    return (users.where(F.col("user_id").isNotNull())
                 .groupBy("user_id").agg(F.min("signup_ts").alias("signup_ts"))
                 .withColumn("new_user", F.when(F.col("signup_ts").isNotNull(),
                                                F.col("signup_ts") <= limit)))
