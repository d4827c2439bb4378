"""Lenient casts and event-name rules on odd values (made up for the tests)."""

from __future__ import annotations

import datetime as dt

from clicklab.config import DEFAULT_ALIASES
from clicklab.functions import clean_label, normalize_event_name, to_id, to_int, to_number, to_ts


def _one(spark, expr, values, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {dtype}")
    return [r[0] for r in df.select(expr("x")).collect()]


def test_to_id_accepts_whole_numbers_only(spark):
    vals = ["12", "12.0", "1e3", " 12 ", "\t7", "1.5", "abc", "-", None, "n/a",
            "99999999999999999999", "1000102264.0", "+5"]
    assert _one(spark, to_id, vals) == [12, 12, 1000, 12, 7, None, None, None, None, None,
                                        None, 1000102264, 5]


def test_to_id_decides_wholeness_on_the_text(spark):
    vals = ["5.0000000000000000001", "1.5e1", "1.25e1", "0e-5", "1e-30", "12.", ".5", "1e30",
            "00012.000", "-7.0", "e3", "."]
    assert _one(spark, to_id, vals) == [None, 15, None, 0, None, 12, None, None, 12, -7,
                                        None, None]


def test_numbers_and_truncated_quantities(spark):
    assert _one(spark, to_number, ["2.50", "-1", "NaN", "Infinity", "x", None]) == \
        [2.5, -1.0, None, None, None, None]
    assert _one(spark, to_int, ["2.0", "3", "2.7", "0", "junk"]) == [2, 3, 2, 0, None]


def test_timestamps_accept_space_or_t_and_reject_junk(spark):
    vals = ["2025-09-01 00:02:39", "2025-09-01T00:02:39", "0000-00-00 00:00:00",
            "not-a-time", "yesterday", "2025-10-23", None]
    t = dt.datetime(2025, 9, 1, 0, 2, 39)
    assert _one(spark, to_ts, vals) == [t, t, None, None, None, None, None]
    assert _one(spark, lambda c: to_ts(c, date_only=True), ["2025-10-23", "TBD"]) == \
        [dt.datetime(2025, 10, 23), None]


def test_labels_and_event_names(spark):
    assert _one(spark, clean_label, [" treatment ", "\tcontrol", "", "  ", "Control", None]) == \
        ["treatment", "control", None, None, "Control", None]
    names = [" PURCHASE ", "View Product", "AddToCart", "checkout_start", "checkout_begin",
             "pdp", "view-product", "", None, "VIEW_HOME"]
    assert _one(spark, lambda c: normalize_event_name(c, DEFAULT_ALIASES), names) == \
        ["purchase", "view_product", "add_to_cart", "begin_checkout", "begin_checkout",
         "pdp_view", "view-product", "", "", "view_home"]


def test_payload_round_trip(spark):
    from clicklab.functions import decode_properties, encode_properties
    df = spark.createDataFrame([(7, "usb blue")], "query_len int, query string")
    text = df.select(encode_properties("query_len", "query").alias("p"))
    assert text.first().p == '{"query_len":7,"query":"usb blue"}'
    back = text.select(decode_properties("p", "query_len INT, query STRING").alias("s")).first().s
    assert (back.query_len, back.query) == (7, "usb blue")


def test_only_decimal_text_is_a_number(spark):
    """Made-up junk that a plain cast would read as numbers."""
    from clicklab.functions import to_number
    rows = [(t,) for t in ("12d", "3F", "0x1p3", "NaN", "Infinity", "", ".", " 12.50 ", "-3", "1e2", ".5")]
    got = [r[0] for r in spark.createDataFrame(rows, "t string").select(to_number("t")).collect()]
    assert got == [None] * 7 + [12.5, -3.0, 100.0, 0.5]


def test_only_valid_json_is_decoded(spark):
    """Made-up payloads that are no JSON although they start like it."""
    from clicklab.functions import decode_properties
    rows = [(t,) for t in ('{"n":5} junk', "{'n':6}", '{"n":4}}', '{"n":1},{"n":2}', "", None, '{"n":7}')]
    got = spark.createDataFrame(rows, "t string").select(decode_properties("t", "n INT")["n"]).collect()
    assert [r[0] for r in got] == [None] * 6 + [7]
