"""Data-quality checks on raw tables.

Checks return the offending rows (so they can be inspected or quarantined) or counts
per rule. They run on raw rows, before cleaning fills the NULLs they look for.
Membership tests are anti/semi joins, which Spark plans as shuffle or broadcast
joins from measured sizes; no key set is ever collected to the driver.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicklab.config import DEVICE_TYPES, EVENT_TYPES, VARIANTS
from clicklab.functions import clean_label, to_id, to_number, to_ts
from clicklab.operators.relational import union_all


def _dtype(df: DataFrame, c: str):
    return df.schema[c].dataType


def orphans(child: DataFrame, key_expr: Column, parent_keys: DataFrame, *,
            null_is_orphan: bool, out_cols: Sequence[str]) -> DataFrame:
    """Rows of ``child`` whose key (after ``key_expr``) is absent from ``parent_keys``.

    ``parent_keys`` has one column ``_k``. A NULL key is an orphan only when
    ``null_is_orphan``; rows whose raw key is NULL are otherwise kept out.
    """
    keyed = child.withColumn("_k", key_expr)
    parents = parent_keys.where(F.col("_k").isNotNull()).distinct()
    missing = keyed.join(parents, "_k", "left_anti")
    if not null_is_orphan:
        missing = missing.where(F.col("_k").isNotNull())
    return missing.select(*out_cols)


def _keys(df: DataFrame, col: str) -> DataFrame:
    return df.select(to_id(col, _dtype(df, col)).alias("_k"))


def orphan_event_users(events: DataFrame, users: DataFrame) -> DataFrame:
    """Events whose user id is unreadable, NULL or unknown to the user dimension."""
    return orphans(events, to_id("user_id", _dtype(events, "user_id")), _keys(users, "user_id"),
                   null_is_orphan=True, out_cols=["event_id", "user_id"])


def orphan_event_sessions(events: DataFrame, sessions: DataFrame) -> DataFrame:
    """Events whose session id is unreadable, NULL or unknown to the session table."""
    return orphans(events, to_id("session_id", _dtype(events, "session_id")),
                   _keys(sessions, "session_id"),
                   null_is_orphan=True, out_cols=["event_id", "session_id"])


def orphan_event_products(events: DataFrame, products: DataFrame) -> DataFrame:
    """Events naming a product the catalogue lacks; a NULL product is never an orphan,
    unreadable product text always is."""
    present = events.where(F.col("product_id").isNotNull())
    return orphans(present, to_id("product_id", _dtype(events, "product_id")),
                   _keys(products, "product_id"),
                   null_is_orphan=True, out_cols=["event_id", "product_id"])


def orphan_session_users(sessions: DataFrame, users: DataFrame) -> DataFrame:
    """Sessions whose owner is NULL or unknown."""
    return orphans(sessions, to_id("user_id", _dtype(sessions, "user_id")),
                   _keys(users, "user_id"), null_is_orphan=True,
                   out_cols=["session_id", "user_id"])


def orphan_assignment_users(assignments: DataFrame, users: DataFrame) -> DataFrame:
    """Assignment rows whose user id is unreadable, NULL or unknown."""
    return orphans(assignments, to_id("user_id", _dtype(assignments, "user_id")),
                   _keys(users, "user_id"), null_is_orphan=True,
                   out_cols=["experiment_name", "user_id"])


def session_bounds(sessions: DataFrame) -> DataFrame:
    """Per session id: the latest start and the earliest end over its rows.

    An event lies before the start of *some* row exactly when it is before the
    largest start, and after the end of some row exactly when it is after the
    smallest end, so repeated session rows collapse to one row per id.
    """
    return (sessions.select(to_id("session_id", _dtype(sessions, "session_id")).alias("session_id"),
                            "session_start_ts", "session_end_ts")
                    .where(F.col("session_id").isNotNull())
                    .groupBy("session_id")
                    .agg(F.max("session_start_ts").alias("_s0"), F.min("session_end_ts").alias("_s1")))


def _outside(ts: str = "event_ts") -> Column:
    return F.coalesce((F.col(ts) < F.col("_s0")) | (F.col(ts) > F.col("_s1")), F.lit(False))


def events_outside_session(events: DataFrame, sessions: DataFrame) -> DataFrame:
    """Events stamped strictly before the start or after the end of a session row with
    their session id. Unmatched events, NULL times and NULL bounds pass."""
    ev = events.select("event_id",
                       to_ts("event_ts", _dtype(events, "event_ts")).alias("event_ts"),
                       to_id("session_id", _dtype(events, "session_id")).alias("session_id"))
    return (ev.join(session_bounds(sessions), "session_id", "inner")
              .where(_outside())
              .select("event_id", "event_ts", "session_id"))


def purchases_missing_fields(events: DataFrame) -> DataFrame:
    """Rows typed exactly 'purchase' lacking a readable price, quantity or discount."""
    miss = (to_number("price_paid", _dtype(events, "price_paid")).isNull()
            | to_number("quantity", _dtype(events, "quantity")).isNull()
            | to_number("discount_amount", _dtype(events, "discount_amount")).isNull())
    return (events.where((F.col("event_type") == F.lit("purchase")) & miss)
                  .select("event_id", "price_paid", "quantity", "discount_amount"))


def non_purchases_with_fields(events: DataFrame) -> DataFrame:
    """Rows not typed exactly 'purchase' (NULL included) carrying any of the three."""
    has = (to_number("price_paid", _dtype(events, "price_paid")).isNotNull()
           | to_number("quantity", _dtype(events, "quantity")).isNotNull()
           | to_number("discount_amount", _dtype(events, "discount_amount")).isNotNull())
    return (events.where(~F.col("event_type").eqNullSafe(F.lit("purchase")) & has)
                  .select("event_id", "event_type", "price_paid", "quantity", "discount_amount"))


def duplicate_keys(df: DataFrame, key: Column, table_name: str) -> DataFrame:
    """Key values held by two or more rows (exact repeats included); NULL keys ignored."""
    return (df.select(key.alias("key_value"))
              .where(F.col("key_value").isNotNull())
              .groupBy("key_value").agg(F.count(F.lit(1)).alias("n"))
              .where(F.col("n") >= 2)
              .select(F.lit(table_name).alias("table_name"), "key_value", "n"))


def count_rules(df: DataFrame, table_name: str, rules: Mapping[str, Column], *,
                name_col: str, count_col: str) -> DataFrame:
    """One aggregate pass counting rows per rule; a rule column is True for a breach."""
    agg = df.agg(*[F.count_if(F.coalesce(c, F.lit(False))).alias(f"_r{i}")
                   for i, c in enumerate(rules.values())])
    rows = F.explode(F.array(*[F.struct(F.lit(name).alias("r"), F.col(f"_r{i}").alias("n"))
                               for i, name in enumerate(rules)])).alias("x")
    return agg.select(rows).select(F.lit(table_name).alias("table_name"),
                                   F.col("x.r").alias(name_col),
                                   F.col("x.n").cast("bigint").alias(count_col))


def value_rules(df: DataFrame, table_name: str) -> dict[str, Column]:
    """Value rules of the warehouse schema for a raw table: True where a row breaks the
    rule; NULL passes every rule."""
    def num(c):
        return to_number(c, _dtype(df, c))
    device = {"device_type_enum": lambda: ~F.col("device_type").isin(*DEVICE_TYPES)}
    rules = {
        "shop_users": device,
        "catalog_products": {"base_price_non_negative": lambda: F.col("base_price") < 0},
        "web_sessions": device | {"end_after_start": lambda: F.col("session_end_ts") < F.col("session_start_ts")},
        "experiment_assignments": {"variant_enum": lambda: ~F.col("variant").isin(*VARIANTS)},
        "event_log": {"event_type_enum": lambda: ~F.col("event_type").isin(*EVENT_TYPES),
                      "price_paid_non_negative": lambda: num("price_paid") < 0,
                      "quantity_positive": lambda: num("quantity") <= 0,
                      "discount_non_negative": lambda: num("discount_amount") < 0},
    }
    return {name: rule() for name, rule in rules[table_name].items()}


# How the required columns of each raw table are read: as an id, a time, a time or bare
# date, a label without outer white space, or as they are.
REQUIRED = {
    "shop_users": {"user_id": "id", "signup_ts": "ts", "country": "raw", "device_type": "raw", "is_new_user": "raw"},
    "catalog_products": {"product_id": "id", "category": "raw", "base_price": "raw"},
    "web_sessions": {"session_id": "id", "user_id": "id", "session_start_ts": "ts", "session_end_ts": "ts",
                     "device_type": "raw"},
    "experiment_assignments": {"experiment_name": "raw", "user_id": "id", "variant": "label", "assignment_ts": "ts_or_date"},
    "event_log": {"event_id": "raw", "event_ts": "ts", "user_id": "id", "session_id": "id", "event_type": "raw"},
}


def missing_values(df: DataFrame, table_name: str) -> dict[str, Column]:
    """Per required column of a raw table: True where its value is missing after lenient
    casts, so junk counts as missing."""
    read = {"id": to_id, "ts": to_ts, "ts_or_date": lambda c, dtype: to_ts(c, dtype, date_only=True),
            "label": lambda c, dtype: clean_label(c), "raw": lambda c, dtype: F.col(c)}
    return {c: read[kind](c, _dtype(df, c)).isNull() for c, kind in REQUIRED[table_name].items()}


def check_violations(users: DataFrame, products: DataFrame, sessions: DataFrame,
                     events: DataFrame, assignments: DataFrame) -> DataFrame:
    """Rows breaking each value rule of the warehouse schema; NULL passes every rule."""
    return union_all([count_rules(df, name, value_rules(df, name), name_col="rule", count_col="n")
                      for name, df in _named(users, products, sessions, events, assignments)])


def null_violations(users: DataFrame, products: DataFrame, sessions: DataFrame,
                    events: DataFrame, assignments: DataFrame) -> DataFrame:
    """Missing values per required column after lenient casts (junk counts as missing)."""
    return union_all([count_rules(df, name, missing_values(df, name), name_col="column_name", count_col="nulls")
                      for name, df in _named(users, products, sessions, events, assignments)])


def _named(users, products, sessions, events, assignments):
    return (("shop_users", users), ("catalog_products", products), ("web_sessions", sessions),
            ("experiment_assignments", assignments), ("event_log", events))


def users_with_conflicting_variants(assignments: DataFrame) -> DataFrame:
    """Users whose assignment rows carry two or more distinct non-NULL arms."""
    rows = assignments.select(to_id("user_id", _dtype(assignments, "user_id")).alias("user_id"),
                              clean_label("variant").alias("variant"))
    per = (rows.where(F.col("user_id").isNotNull())
               .groupBy("user_id")
               .agg(F.array_sort(F.collect_set("variant")).alias("variants"),
                    F.count(F.lit(1)).alias("rows")))
    return per.where(F.size("variants") >= 2).select("user_id", "variants", "rows")


def validate_raw(users: DataFrame, products: DataFrame, sessions: DataFrame,
                 events: DataFrame) -> DataFrame:
    """Four row counts and six broken-event counts as (check, n), zeros included.

    The six event checks run in one pass: each event is left-joined once to the
    user keys, the per-session bounds and the product keys (all unique per key), and
    one conditional aggregate counts every check, so each event counts at most once
    per check.
    """
    def keys(df, col, name):
        return (df.select(to_id(col, _dtype(df, col)).alias(name)).where(F.col(name).isNotNull())
                  .distinct().withColumn(f"_has_{name}", F.lit(True)))

    def num(c):
        return to_number(c, _dtype(events, c))
    ev = events.select(
        "event_type", "product_id",
        to_id("user_id", _dtype(events, "user_id")).alias("uid"),
        to_id("session_id", _dtype(events, "session_id")).alias("session_id"),
        to_id("product_id", _dtype(events, "product_id")).alias("pid"),
        to_ts("event_ts", _dtype(events, "event_ts")).alias("event_ts"),
        num("price_paid").isNull().alias("_p"), num("quantity").isNull().alias("_q"),
        num("discount_amount").isNull().alias("_d"))
    flagged = (ev.join(keys(users, "user_id", "uid"), "uid", "left")
                 .join(session_bounds(sessions).withColumn("_has_session", F.lit(True)),
                       "session_id", "left")
                 .join(keys(products, "product_id", "pid"), "pid", "left"))
    is_purchase = F.col("event_type") == F.lit("purchase")
    any_missing = F.col("_p") | F.col("_q") | F.col("_d")
    any_present = ~(F.col("_p") & F.col("_q") & F.col("_d"))
    checks = {
        "orphan_users": F.col("_has_uid").isNull(),
        "orphan_sessions": F.col("_has_session").isNull(),
        "orphan_products": F.col("product_id").isNotNull() & F.col("_has_pid").isNull(),
        "outside_session": _outside(),
        "purchases_missing_fields": is_purchase & any_missing,
        "non_purchases_with_fields": ~F.col("event_type").eqNullSafe(F.lit("purchase")) & any_present,
    }
    event_counts = flagged.agg(*[F.count_if(F.coalesce(c, F.lit(False))).alias(n)
                                 for n, c in checks.items()])
    sizes = [df.agg(F.count(F.lit(1)).alias("n")).select(F.lit(name).alias("check"), "n")
             for name, df in (("users_rows", users), ("products_rows", products),
                              ("sessions_rows", sessions), ("events_rows", events))]
    unpivoted = event_counts.select(F.explode(F.array(*[
        F.struct(F.lit(n).alias("check"), F.col(n).alias("n")) for n in checks])).alias("x")
    ).select("x.check", "x.n")
    return union_all(sizes + [unpivoted]).select("check", F.col("n").cast("bigint"))
