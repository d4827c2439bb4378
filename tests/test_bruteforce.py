"""Queries without reference SQL, checked against brute-force computations in Python
over the collected (small) inputs, or against their stated error bounds."""

from __future__ import annotations

import hashlib
import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from clicklab.plans import activity, pipeline, readouts


@pytest.fixture(scope="module")
def outcomes(spark, sf001):
    return [r.asDict() for r in pipeline.outcomes(spark, sf001).collect()]


def _z(n_a, x_a, n_b, x_b):
    p = (x_a + x_b) / (n_a + n_b)
    z = (x_b / n_b - x_a / n_a) / math.sqrt(p * (1 - p) * (1 / n_a + 1 / n_b))
    return z, math.erfc(abs(z) / math.sqrt(2))


def test_z_test_and_report_match_brute_force(spark, sf001, outcomes):
    arm = defaultdict(lambda: [0, 0])
    for r in outcomes:
        arm[r["variant"]][0] += 1
        arm[r["variant"]][1] += r["purchased"]
    (n_c, x_c), (n_t, x_t) = arm["control"], arm["treatment"]
    z, p = _z(n_c, x_c, n_t, x_t)
    got = readouts.two_proportion_z_test(spark, sf001).first()
    assert (got.control_users, got.treatment_users) == (n_c, n_t)
    assert got.z_score == pytest.approx(z, rel=1e-9) and got.p_value == pytest.approx(p, rel=1e-9)
    report = readouts.ab_test_report(spark, sf001).collect()
    assert {r.variant for r in report} == {v for v in arm if v is not None}
    assert all(r.z_score == pytest.approx(z, rel=1e-9) for r in report)


def test_aa_split_matches_md5_buckets(spark, sf001, outcomes):
    arm = {"a": [0, 0], "b": [0, 0]}
    for r in outcomes:
        h = int(hashlib.md5(f"aa:{r['user_id']}".encode()).hexdigest()[:8], 16) / 2 ** 32
        a = arm["a" if h < 0.5 else "b"]
        a[0] += 1
        a[1] += r["purchased"]
    got = readouts.aa_test_random_split(spark, sf001).first()
    assert (got.a_users, got.b_users) == (arm["a"][0], arm["b"][0])
    z, p = _z(arm["a"][0], arm["a"][1], arm["b"][0], arm["b"][1])
    assert got.z_score == pytest.approx(z, rel=1e-9) and got.p_value == pytest.approx(p, rel=1e-9)


def test_approx_distinct_counts_within_five_percent(spark, sf001):
    exact = {r.dt: r.active_users for r in activity.daily_active_users(spark, sf001).collect()}
    approx = {r.dt: r.approx_active_users
              for r in activity.approx_daily_active_users(spark, sf001).collect()}
    assert set(approx) == set(exact)
    assert all(abs(approx[d] - exact[d]) <= 0.05 * exact[d] for d in exact)
    clean = pipeline.clean_events(spark, sf001).where("event_name = 'view_product' "
                                                     "AND product_id IS NOT NULL")
    exact_p = {r.variant: r.n for r in clean.groupBy("variant")
               .agg(F.countDistinct("product_id").alias("n")).collect()}
    approx_p = {r.variant: r.approx_products
                for r in activity.approx_distinct_products_viewed(spark, sf001).collect()}
    assert set(approx_p) == set(exact_p)
    assert all(abs(approx_p[v] - exact_p[v]) <= 0.05 * exact_p[v] for v in exact_p)


def _rank_ok(values, q, got):
    values = sorted(values)
    n = len(values)
    ranks = [i + 1 for i, v in enumerate(values) if v == got]
    return ranks and min(abs(r - q * n) for r in ranks) <= max(0.01 * n, 1)


def test_approx_quantiles_are_values_within_one_percent_of_rank(spark, sf001, outcomes):
    buyers = defaultdict(list)
    for r in outcomes:
        if r["variant"] is not None and r["purchased"] == 1:
            buyers[r["variant"]].append(r["revenue"])
    rows = readouts.approx_revenue_quantiles(spark, sf001).collect()
    assert len(rows) == 3 * len(buyers)
    for r in rows:
        assert r.buyers == len(buyers[r.variant])
        assert _rank_ok(buyers[r.variant], r.quantile, r.revenue)

    st = pipeline.staged(spark, sf001)
    arms = {r.user_id: r.variant for r in st.assignments.collect() if r.variant is not None}
    durations = defaultdict(list)
    for s in st.sessions.collect():
        if s.session_duration_seconds is not None and s.user_id in arms:
            durations[arms[s.user_id]].append(s.session_duration_seconds)
    for r in readouts.approx_session_duration_quantiles(spark, sf001).collect():
        assert r.sessions == len(durations[r.variant])
        assert _rank_ok(durations[r.variant], r.quantile, r.duration_seconds)
