"""Experiment readouts, related products and daily summaries on small made-up tables."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from clicklab.functions import decode_properties, to_ts
from clicklab.operators import experiments as ex
from clicklab.operators import sketches
from clicklab.operators.related import related_products, session_blocks

CLEAN = "user_id long, event_id string, event_ts string, event_name string"


def clean(spark, rows):
    return (spark.createDataFrame([(u, str(i), ts, name) for i, (u, ts, name) in enumerate(rows)], CLEAN)
                 .withColumn("event_ts", F.col("event_ts").cast("timestamp_ntz")))


def test_experiments_that_overlap_have_their_own_exposures(spark):
    registry = spark.createDataFrame(
        [("logged", "e1", "2025-01-01 00:00:00", "2025-01-10 00:00:00", ["a", "b"], [0.5, 0.5], "view"),
         ("hashed", "e2", "2025-01-05 00:00:00", None, ["only", "none"], [1.0, 0.0], "search")],
        "experiment_name string, experiment_id string, start_ts string, end_ts string, variants array<string>, "
        "traffic_split array<double>, eligibility_event string").withColumns(
        {c: F.col(c).cast("timestamp_ntz") for c in ("start_ts", "end_ts")})
    events = clean(spark, [
        (1, "2024-12-31 23:59:59", "view"), (1, "2025-01-02 00:00:00", "view"), (1, "2025-01-09 00:00:00", "purchase"),  # a week later: too late
        (2, "2025-01-09 23:59:59", "view"), (2, "2025-01-16 23:59:58", "purchase"), (2, "2025-03-01 00:00:00", "search"),
        (3, "2025-01-10 00:00:00", "view"), (3, "2025-01-05 00:00:00", "search"), (3, "2025-01-05 00:00:00", "purchase"),
        (4, "2025-01-06 00:00:00", "search"), (5, "2025-01-03 00:00:00", "view")])
    arms = spark.createDataFrame([("logged", 1, "a", None), ("logged", 2, "a", "2025-01-02 00:00:00"), ("logged", 2, "b", "2025-01-01 00:00:00"),
                                  ("logged", 3, "b", None), ("other", 5, "b", None)],
                                 "experiment_name string, user_id long, variant string, assignment_ts string")
    users = spark.createDataFrame([(1,), (2,), (3,), (3,)], "user_id long")          # user 4 is unknown
    exposed = ex.experiment_arms(ex.experiment_exposures(events, registry), arms, users, registry)
    got = {(r.experiment_name, r.variant): tuple(r)[3:] for r in ex.readout_all_experiments(exposed, events, registry).collect()}
    assert got.pop(("logged", "b"))[:4] == (1, 1, 1.0, 1.0)
    assert got == {("logged", "a"): (1, 0, 0.0, None, None, None), ("hashed", "only"): (2, 1, 0.5, None, None, None),
                   ("hashed", "none"): (0, 0, None, None, None, None)}


def test_funnel_steps_follow_each_other(spark):
    day = "2025-01-01 00:00:0"
    events = clean(spark, [
        (1, day + "1", "add_to_cart"), (1, day + "1", "begin_checkout"), (1, day + "5", "purchase"),      # two steps at once
        (2, day + "2", "purchase"), (2, day + "3", "begin_checkout"), (2, day + "4", "add_to_cart"),      # the wrong way round
        (3, "2025-01-08 00:00:00", "add_to_cart"), (4, day + "3", "add_to_cart"), (4, day + "9", "begin_checkout")])
    exposure = spark.createDataFrame([(u, "a", day + "0") for u in (1, 2, 3, 4)] + [(5, None, day + "0"), (6, "b", day + "0")],
                                     "user_id long, variant string, exposure_ts string").withColumn("exposure_ts", F.col("exposure_ts").cast("timestamp_ntz"))
    for hot in (1, 1000):                                # with and without users spread over tasks
        got = {(r.variant, r.step_order): tuple(r)[3:] for r in ex.ordered_funnel(events, exposure, hot_key_rows=hot).collect()}
        assert got == {("a", 1): (4, None, None), ("a", 2): (3, 0.75, 3.0), ("a", 3): (2, 2 / 3, 3.0), ("a", 4): (1, 0.5, 4.0),
                       ("b", 1): (1, None, None), ("b", 2): (0, 0.0, None), ("b", 3): (0, None, None), ("b", 4): (0, None, None)}


def test_an_arm_without_users_leaves_only_the_counts(spark):
    outcomes = (spark.createDataFrame([(1, "control", "2025-01-01 00:00:00", 1)], "user_id long, variant string, exposure_ts string, purchased int")
                     .withColumn("exposure_ts", F.col("exposure_ts").cast("timestamp_ntz")))
    assert tuple(ex.adjusted_conversion_lift(clean(spark, []), outcomes).first()) == (1, 0) + (None,) * 7


def test_related_products_in_blocks(spark):
    sessions = {1: range(40), 2: range(0, 40, 3), 3: [5], 4: [6, 9]}
    views = spark.createDataFrame([(s, p) for s, products in sessions.items() for p in products], "session_id long, product_id long")
    pairs = Counter((a, b) for products in sessions.values() for a in products for b in products if a != b)
    want = {(a, k, b, n) for a in range(40) for k, (n, b) in enumerate(sorted(((n, b) for (x, b), n in pairs.items() if x == a),
                                                                           key=lambda x: (-x[0], x[1]))[:10], 1)}
    for most in (4, 1000):
        assert {tuple(r)[:4] for r in related_products(views, session_blocks(views, most)).collect()} == want


def test_late_events_join_the_summary_of_their_day(spark, tmp_path):
    def day(d, users):
        return spark.createDataFrame([(dt.date(2025, 1, d), u) for u in users], "dt date, user_id long")
    for events in (day(1, range(1000)), day(5, range(500, 1500)), day(5, range(500, 1500)), day(1, range(2000, 2500)), day(9, [1])):
        sketches.add_daily_users(events, f"{tmp_path}/daily")
    got = {(r.dt.day, r.window_days): r.approx_active_users for r in sketches.rolling_active_users(spark, f"{tmp_path}/daily").collect()}
    want = {(1, 7): 1500, (1, 28): 1500, (5, 7): 2000, (5, 28): 2000, (9, 7): 1001, (9, 28): 2000}
    assert got.keys() == want.keys() and all(abs(got[k] / want[k] - 1) < 0.05 for k in want)


def test_text_that_only_begins_like_a_time_or_payload(spark):
    row = spark.createDataFrame([("2025-01-01 00:00:00\n", '{"n": 3}]', '{"n": 3}', '{"n": 3},{"n": 4}')], "t string, a string, b string, c string")
    assert tuple(row.select(to_ts("t"), *(decode_properties(c, "n int")["n"] for c in "abc")).first()) == (None, None, 3, None)


def test_users_of_an_arm_without_a_planned_share_count_in_the_total(spark):
    registry = spark.createDataFrame([("x", ["a", "b", "c"], [0.5, 0.5, 0.0])], "experiment_name string, variants array<string>, traffic_split array<double>")
    exposure = spark.createDataFrame([(v,) for v in "abc" * 10], "variant string")
    assert {r.variant: r.expected for r in ex.sample_ratio_mismatch(exposure, registry, "x").collect()} == {"a": 15.0, "b": 15.0, "c": 0.0}


def test_false_alarms_stay_rare_when_read_daily(spark):
    """Sixty experiments without any effect, each read on thirty days."""
    rng = np.random.default_rng(4)
    alarms = 0
    for _ in range(60):
        n = 3000
        rows = pd.DataFrame({"variant": rng.choice(["control", "treatment"], n), "purchased": rng.random(n) < 0.1,
                             "exposure_ts": pd.Timestamp("2025-01-01") + pd.to_timedelta(rng.integers(0, 30, n), "D")})
        daily = rows.assign(day=rows.exposure_ts).groupby(["day", "variant"]).purchased.agg(["size", "sum"]).unstack().cumsum()
        (nc, nt), (xc, xt) = daily["size"].to_numpy().T, daily["sum"].to_numpy().T
        v = xc / nc * (1 - xc / nc) / nc + xt / nt * (1 - xt / nt) / nt
        p = np.minimum(1, np.sqrt((v + 1e-4) / v) * np.exp(-1e-4 * (xt / nt - xc / nc) ** 2 / (2 * v * (v + 1e-4))))
        alarms += p.min() < 0.05
    last = ex.monitor_lift_daily(spark.createDataFrame(rows).selectExpr("variant", "cast(purchased as int) purchased", "cast(exposure_ts as timestamp_ntz) exposure_ts"))
    assert np.allclose([r.p_value for r in last.orderBy("day").collect()], np.minimum.accumulate(p))
    assert alarms <= 5


def test_redrawn_quantiles_agree_with_a_bootstrap(spark):
    rng = np.random.default_rng(3)
    arms = {"control": np.round(rng.gamma(2, 20, 400), 0), "treatment": np.round(rng.gamma(2, 25, 300), 0)}
    outcomes = spark.createDataFrame([(v, 1, float(x)) for v, xs in arms.items() for x in xs] + [("control", 0, 0.0), (None, 1, 5.0)],
                                     "variant string, purchased int, revenue double")
    got = {r["quantile"]: r for r in ex.revenue_quantile_lift(outcomes).collect()}
    for q, r in got.items():
        exact = [np.quantile(x, q, method="inverted_cdf") for x in arms.values()]
        assert (r.control_buyers, r.treatment_buyers, r.control_revenue, r.treatment_revenue, r.difference) == (400, 300, *exact, exact[1] - exact[0])
        redrawn = [np.quantile(rng.choice(x, (4000, len(x))), q, axis=1, method="inverted_cdf") for x in arms.values()]
        differences = redrawn[1] - redrawn[0]
        assert 0.005 <= (differences <= r.ci_low).mean() and (differences < r.ci_low).mean() <= 0.05
        assert 0.005 <= (differences >= r.ci_high).mean() and (differences > r.ci_high).mean() <= 0.05
    assert sorted(map(str, ex.revenue_quantile_lift(outcomes.repartition(5)).collect())) == sorted(map(str, got.values()))
    empty = ex.revenue_quantile_lift(outcomes.where("variant = 'control'")).where("quantile = 0.5").first()
    assert (empty.control_buyers, empty.treatment_buyers, empty.treatment_revenue, empty.difference, empty.ci_low) == (400, 0, None, None, None)
