"""A small hand-made shop (invented for the tests) whose marts are worked out by hand.

It pins the interval boundaries (an event exactly at +7 days is outside the outcome
window and inside the retention window; exactly +8 days is outside both), the NULL
rules (a NULL discount voids a purchase's revenue) and the name aliases.
"""

from __future__ import annotations

import datetime as dt
import io

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

ASSIGNMENTS = """experiment_name,user_id,variant,assignment_ts
exp1,1,control,2023-06-01
exp1,2, treatment ,2023-06-01
exp1,2,control,2023-06-02
exp1,3,treatment,2023-06-01
exp1,5,control,2023-06-01
exp1,abc,control,2023-06-01
"""

SESSIONS = """session_id,user_id,session_start_ts,session_end_ts,device_type
10,1,2023-06-01 10:00:00,2023-06-01 10:10:00,mobile
11,1,2023-06-03 09:00:00,2023-06-03 09:05:00,mobile
12,1,2023-06-08 10:00:00,2023-06-08 10:15:00,mobile
20,2,2023-06-02 12:00:00,2023-06-02 12:02:00,desktop
21,2,2023-06-10 12:00:00,2023-06-10 12:01:00,desktop
30,3,2023-06-04 08:00:00,2023-06-04 08:20:00,mobile
40,4,2023-06-05 07:00:00,2023-06-05 07:01:00,desktop
50,5,2023-06-06 06:00:00,2023-06-06 06:01:00,mobile
"""

EVENTS = """event_id,event_ts,user_id,session_id,product_id,event_type,price_paid,quantity,discount_amount,properties
1,2023-06-01 10:00:00,1,10,,session_start,,,,
2,2023-06-01 10:00:10,1,10,,search,,,,"{""query_len"": 7}"
3,2023-06-01 10:00:30,1,10,1,View Product,,,,
4,2023-06-01 10:01:00,1,10,1,AddToCart,,,,
5,2023-06-01 10:02:00,1,10,1,checkout_start,,,,
6,2023-06-01 10:03:00,1,10,1, PURCHASE ,20.00,2.0,5.00,
7,2023-06-03 09:00:00,1,11,2,view_product,,,,
8,2023-06-08 10:00:30,1,12,2,purchase,100.00,1.0,0.00,
9,2023-06-02 12:00:00,2,20,2,view_product,,,,
10,2023-06-10 12:00:00,2,21,,session_start,,,,
11,2023-06-04 08:00:05,3,30,1,view_product,,,,
12,2023-06-04 08:25:00,3,30,1,purchase,20.00,1.0,,
13,2023-06-05 07:00:10,4,40,99,view_product,9.99,,,
14,2023-06-06 06:00:10,5,50,1,pdp,,,,
15,not-a-time,1,10,,logout,,,,
16,2023-06-01 10:04:00,,10,,logout,,,,
17,2023-06-01 10:05:00,1,,,logout,,,,
"""

# user_id -> (variant, exposure_ts, exposure_session_id, add_to_cart, begin_checkout,
#             purchased, revenue, events_in_window, events_in_exposure_session, bounce,
#             avg_session_duration_seconds, retained_7d)
EXPECTED_MARTS = {
    1: ("control", dt.datetime(2023, 6, 1, 10, 0, 30), 10, 1, 1, 1, 35.0, 5, 6, 0, 600.0, 1),
    2: ("treatment", dt.datetime(2023, 6, 2, 12, 0, 0), 20, 0, 0, 0, 0.0, 1, 1, 1, 120.0, 0),
    3: ("treatment", dt.datetime(2023, 6, 4, 8, 0, 5), 30, 0, 0, 1, 0.0, 2, 2, 0, None, 0),
    4: (None, dt.datetime(2023, 6, 5, 7, 0, 10), 40, 0, 0, 0, 0.0, 1, 1, 1, None, 0),
}


def _text(spark: SparkSession, csv: str) -> DataFrame:
    pdf = pd.read_csv(io.StringIO(csv), dtype=str, keep_default_na=False, na_values=[""])
    pdf = pdf.astype(object).where(pdf.notna(), None)
    schema = ", ".join(f"`{c}` string" for c in pdf.columns)
    return spark.createDataFrame(pdf, schema)


def assignments(spark: SparkSession) -> DataFrame:
    # Keep the padded variant exactly as written.
    rows = [line.split(",") for line in ASSIGNMENTS.strip().splitlines()[1:]]
    return spark.createDataFrame(rows, "experiment_name string, user_id string, variant string, "
                                       "assignment_ts string")


def sessions(spark: SparkSession) -> DataFrame:
    return _text(spark, SESSIONS).selectExpr(
        "CAST(session_id AS BIGINT) session_id", "CAST(user_id AS BIGINT) user_id",
        "CAST(session_start_ts AS TIMESTAMP_NTZ) session_start_ts",
        "CAST(session_end_ts AS TIMESTAMP_NTZ) session_end_ts", "device_type")


def events(spark: SparkSession) -> DataFrame:
    raw = _text(spark, EVENTS)
    # Event 6 keeps its padding; pandas keeps it since dtype is str.
    return raw.selectExpr("*", "CAST(coalesce(try_cast(event_ts AS TIMESTAMP_NTZ), "
                               "TIMESTAMP_NTZ'2023-06-01 00:00:00') AS TIMESTAMP_NTZ) received_ts")


def users(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([(i, None, "US", "mobile", None) for i in range(1, 6)],
                                 "user_id bigint, signup_ts timestamp_ntz, country string, "
                                 "device_type string, is_new_user boolean")


def products(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([(1, "Books", 9.99), (2, "Toys", 19.99)],
                                 "product_id bigint, category string, base_price double")
