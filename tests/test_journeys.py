"""Event flow and search revenue on sessions worked out by hand (made up for the tests)."""

from __future__ import annotations

from pyspark.sql import functions as F

from clicklab.config import ExperimentSpec
from clicklab.operators import journeys

COLUMNS = ("event_id string, event_ts string, user_id bigint, session_id bigint, event_name string, "
           "variant string, properties string, net_revenue double")


def _clean(spark, rows):
    return (spark.createDataFrame([(i, f"2025-01-01 10:00:{s:02}", *rest) for i, s, *rest in rows], COLUMNS)
                 .withColumn("event_ts", F.col("event_ts").cast("timestamp_ntz")))


def test_flow_orders_ties_by_id_and_ignores_repeated_rows(spark):
    rows = [("2", 1, 1, 1, "search", "a", None, 0.0), ("10", 1, 1, 1, "browse", "a", None, 0.0),
            ("x", 1, 1, 1, "add", "a", None, 0.0), ("11", 5, 1, 1, "search", "a", None, 0.0),
            ("12", 1, 2, 1, "search", None, None, 0.0)]
    flow = {(r.variant, r.from_event, r.to_event): (r.steps, r.share)
            for r in journeys.session_event_flow(_clean(spark, rows + rows[:2])).collect()}
    assert flow == {("a", "(entry)", "search"): (1, 1.0), ("a", "search", "browse"): (1, 0.5),
                    ("a", "browse", "add"): (1, 1.0), ("a", "add", "search"): (1, 1.0),
                    ("a", "search", "(exit)"): (1, 0.5),
                    (None, "(entry)", "search"): (1, 1.0), (None, "search", "(exit)"): (1, 1.0)}


def test_purchases_count_for_the_latest_search(spark):
    def search(i, second, payload, user=1):
        return (i, second, user, 1, "search", "a", payload, 0.0)

    def purchase(i, second, revenue, user=1):
        return (i, second, user, 1, "purchase", "a", None, revenue)

    rows = [purchase("1", 0, 1.0), search("2", 1, '{"query": " Tent "}'), purchase("3", 1, 2.0),
            search("4", 2, '{"query": 5}'), purchase("5", 3, None), search("6", 4, '{"query": "wool"}'),
            search("7", 4, '{"query": "lamp"}'), search("8", 4, '{"query": "a"} junk'),
            purchase("9", 5, 4.0), purchase("9", 5, 4.0), purchase("10", 9, 8.0, user=2)]
    events = journeys.searches_and_purchases(_clean(spark, rows), ExperimentSpec())
    got = {(r.searched, r.query): (r.searches, r.purchases, r.revenue)
           for r in journeys.search_attributed_revenue(events).collect()}
    assert got == {(False, None): (0, 2, 9.0), (True, "tent"): (1, 1, 2.0), (True, None): (2, 1, 0.0),
                   (True, "wool"): (1, 0, 0.0), (True, "lamp"): (1, 2, 8.0)}
