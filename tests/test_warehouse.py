"""The constrained load on a made-up shop worked out by hand, and reads in even parts."""

from __future__ import annotations

import random

import duckdb
import pytest
from pyspark.sql import functions as F

from clicklab.operators.warehouse_load import WAREHOUSE_TABLES, check_rows

DAY = "2025-01-01 00:00:00"
USERS = [(1, DAY, "US", "mobile", True), (1, DAY, "US", "mobile", True), (2, DAY, "US", "tablet", True),
         (3, None, "US", "mobile", True)]
PRODUCTS = [(7, "Toys", 1.0), (8, "Toys", -1.0), (9, None, 1.0)]
# Session 20 falls with user 2, session 12 ends before it starts.
SESSIONS = [(10, 1, DAY, DAY, "mobile"), (20, 2, DAY, DAY, "mobile"), (11, 1, DAY, None, "mobile"),
            (12, 1, DAY, "2024-12-31 00:00:00", "mobile"), (13, 5, DAY, DAY, "desktop")]
ARMS = [("x", "1.0", "control", DAY), ("x", "1", "treatment", "2025-01-01"), ("x", "2", "control", DAY),
        ("x", "1", " control", DAY), ("x", "?", "control", DAY), ("y", "1", "control", DAY)]
# Event b names a session whose user was rejected: the second level of the cascade.
EVENTS = [("a", DAY, "1", "10", None, "search"), ("a", DAY, "1", "10.0", "7", "search"), ("b", DAY, "1", "20", None, "search"),
          ("c", DAY, "1", "10", "8", "search"), ("d", DAY, "1", "10", "junk", "search"), ("e", DAY, "1", "10", "7.0", "SEARCH"),
          ("f", "later", "1", "10", "7", "search"), ("g", DAY, "2", "10", None, "search"), ("h", DAY, "1", "10", "7", "search")]


@pytest.fixture
def shop(spark, tmp_path):
    def write(name, rows, schema, times=()):
        df = spark.createDataFrame(rows, schema)
        for c in times:
            df = df.withColumn(c, F.col(c).cast("timestamp_ntz"))
        df.write.parquet(f"{tmp_path}/{name}.parquet")
    write("shop_users", USERS, "user_id long, signup_ts string, country string, device_type string, is_new_user boolean", ["signup_ts"])
    write("catalog_products", PRODUCTS, "product_id long, category string, base_price double")
    write("web_sessions", SESSIONS, "session_id long, user_id long, session_start_ts string, session_end_ts string, device_type string",
          ["session_start_ts", "session_end_ts"])
    write("experiment_assignments", ARMS, "experiment_name string, user_id string, variant string, assignment_ts string")
    write("event_log", [(*e, None, None, None, None) for e in EVENTS],
          "event_id string, event_ts string, user_id string, session_id string, product_id string, event_type string, "
          "price_paid string, quantity string, discount_amount string, properties string")
    return str(tmp_path)


def test_checked_rows_hold_each_value_once(spark, shop):
    users, *_, events = WAREHOUSE_TABLES
    keys = {t.raw: spark.range(20).select(F.col("id").alias("key")) for t in WAREHOUSE_TABLES}
    checked = check_rows(spark.read.parquet(f"{shop}/event_log.parquet"), events, keys)
    assert checked.columns == ["row", "raw", "outcome", "event_id"]
    assert checked.select("raw.*").count() == len(EVENTS)
    assert check_rows(spark.read.parquet(f"{shop}/shop_users.parquet"), users, keys).columns == ["row", "raw", "outcome", "user_id"]
