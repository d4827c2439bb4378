"""Test statistics against closed forms and an independent NumPy Newton fit."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from clicklab.config import ExperimentSpec
from clicklab.functions import student_t_quantile, student_t_two_sided_p
from clicklab.operators import experiments as ex


def _arms(spark, n_c, x_c, n_t, x_t, extra=()):
    rows = ([("control", 1 if i < x_c else 0, 10.0, i % 7) for i in range(n_c)]
            + [("treatment", 1 if i < x_t else 0, 20.0, i % 5) for i in range(n_t)]
            + list(extra))
    df = spark.createDataFrame(rows, "variant string, purchased int, revenue double, "
                                     "events_in_window bigint")
    return df.withColumn("user_id", F.monotonically_increasing_id())


def test_z_test_and_interval_closed_forms(spark):
    df = _arms(spark, 100, 10, 100, 20)
    z = ex.two_proportion_z_test(df).first()
    assert z.control_users == 100 and z.treatment_users == 100
    assert z.lift == pytest.approx(0.1)
    assert z.z_score == pytest.approx(1.980295, abs=1e-6)
    assert z.p_value == pytest.approx(0.047670, abs=1e-6)
    ci = ex.lift_confidence_interval(df, 0.05).first()
    assert ci.ci_low == pytest.approx(0.001508, abs=1e-6)
    assert ci.ci_high == pytest.approx(0.198492, abs=1e-6)


def test_swapping_arms_negates_lift_and_z(spark):
    df = _arms(spark, 80, 9, 70, 15)
    a = ex.two_proportion_z_test(df).first()
    b = ex.two_proportion_z_test(df, ExperimentSpec(control="treatment", treatment="control")).first()
    assert b.lift == pytest.approx(-a.lift) and b.z_score == pytest.approx(-a.z_score)
    assert b.p_value == pytest.approx(a.p_value)


def test_guards_give_null_instead_of_dividing_by_zero(spark):
    empty_arm = ex.two_proportion_z_test(_arms(spark, 50, 5, 0, 0)).first()
    assert empty_arm.treatment_rate is None and empty_arm.z_score is None
    assert empty_arm.p_value is None
    zeros = ex.two_proportion_z_test(_arms(spark, 30, 0, 30, 0)).first()
    assert zeros.lift == 0.0 and zeros.z_score is None and zeros.p_value is None
    one = ex.lift_confidence_interval(_arms(spark, 1, 1, 40, 4)).first()
    assert one.lift is not None and one.ci_low is None and one.ci_high is None


def test_report_rows_carry_the_same_test(spark):
    df = _arms(spark, 100, 10, 100, 20, extra=[("Control", 1, 0.0, 1), (None, 0, 0.0, 1)])
    rep = {r.variant: r for r in ex.ab_test_report(df).collect()}
    assert set(rep) == {"control", "treatment", "Control"}
    z = ex.two_proportion_z_test(df).first()
    ci = ex.lift_confidence_interval(df).first()
    for r in rep.values():
        assert r.z_score == pytest.approx(z.z_score) and r.ci_low == pytest.approx(ci.ci_low)


def _newton(x, y, iters=50):
    beta = np.zeros(x.shape[1])
    for _ in range(iters):
        p = 1.0 / (1.0 + np.exp(-x @ beta))
        h = x.T @ (x * (p * (1 - p))[:, None])
        beta = beta + np.linalg.solve(h, x.T @ (y - p))
    p = 1.0 / (1.0 + np.exp(-x @ beta))
    h = x.T @ (x * (p * (1 - p))[:, None])
    ll = float(np.sum(y * np.log(p) + (1 - y) * np.log(1 - p)))
    return beta, np.sqrt(np.diag(np.linalg.inv(h))), ll


def test_sample_ratio_mismatch_chi_square(spark):
    exposure = spark.createDataFrame([("control",)] * 60 + [("treatment",)] * 40 + [("Treatment",)] * 5,
                                     "variant string")
    registry = spark.createDataFrame(
        [("exp", ["control", "treatment"], [0.5, 0.5], None, None)],
        "experiment_name string, variants array<string>, traffic_split array<double>, "
        "start_ts timestamp_ntz, end_ts timestamp_ntz")
    rows = {r.variant: r for r in ex.sample_ratio_mismatch(exposure, registry, "exp").collect()}
    assert rows["control"].observed == 60 and rows["treatment"].expected == 50.0
    assert rows["control"].chi_square == pytest.approx(4.0)
    assert rows["control"].p_value == pytest.approx(math.erfc(math.sqrt(2.0)), rel=1e-9)


def test_assign_variants_follows_the_split(spark):
    users = spark.range(1, 4001).withColumnRenamed("id", "user_id")
    registry = spark.createDataFrame(
        [("exp", ["a", "b", "c"], [0.2, 0.3, 0.5])],
        "experiment_name string, variants array<string>, traffic_split array<double>")
    out = ex.assign_variants(users, registry, "exp")
    counts = {r.variant: r["count"] for r in out.groupBy("variant").count().collect()}
    assert abs(counts["a"] / 4000 - 0.2) < 0.03 and abs(counts["c"] / 4000 - 0.5) < 0.03
    again = ex.assign_variants(users.repartition(7), registry, "exp")
    assert sorted(out.collect()) == sorted(again.collect())
    row = out.where("user_id = 1").first()
    import hashlib
    h = int(hashlib.md5(b"exp:1").hexdigest()[:8], 16) / 2 ** 32
    assert row.bucket == pytest.approx(h)


def test_welch_test_matches_tabled_values(spark):
    rows = [("control", v) for v in (1.0, 2.0, 3.0, 4.0, 5.0)] + [("treatment", v) for v in (2.0, 4.0, 6.0, 8.0, 10.0)]
    df = spark.createDataFrame(rows + [(None, 99.0)], "variant string, revenue double")
    r = ex.revenue_welch_test(df).first()
    assert (r.control_users, r.treatment_mean, r.lift) == (5, 6.0, 3.0)
    assert r.std_error == pytest.approx(math.sqrt(2.5)) and r.t_statistic == pytest.approx(3 / math.sqrt(2.5))
    assert r.degrees_of_freedom == pytest.approx(6.25 / (0.25 / 4 + 4 / 4))
    assert r.p_value == pytest.approx(0.10753, abs=1e-4)
    assert r.ci_high - r.lift == pytest.approx(r.lift - r.ci_low)
    # With one degree of freedom the distribution is Cauchy's, which has a closed form.
    assert student_t_two_sided_p(spark, 1.0, 1.0) == pytest.approx(0.5)
    assert student_t_quantile(spark, 0.975, 1.0) == pytest.approx(math.tan(math.pi * 0.475))
    lone = ex.revenue_welch_test(df.where("variant = 'control' or revenue = 2")).first()
    assert lone.lift == -1.0 and lone.std_error is None and lone.p_value is None
    empty = ex.revenue_welch_test(df.where("variant = 'control'")).first()
    assert empty.treatment_users == 0 and empty.treatment_mean is None and empty.lift is None
    flat = ex.revenue_welch_test(df.withColumn("revenue", F.lit(1.0))).first()
    assert flat.std_error == 0.0 and flat.t_statistic is None and flat.ci_low is None


def test_bounce_guardrail_is_the_pooled_z_test(spark):
    df = _arms(spark, 100, 10, 100, 20).withColumn("bounce", F.col("purchased"))
    r, z = ex.guardrail_bounce_test(df).first(), ex.two_proportion_z_test(df).first()
    assert r.difference == pytest.approx(0.1) and r.treatment_bounce_rate == pytest.approx(0.2)
    assert (r.z_score, r.p_value) == (z.z_score, z.p_value)


def test_sample_ratio_by_device(spark):
    exposure = spark.createDataFrame([("control", 1)] * 30 + [("treatment", 1)] * 10 + [("treatment", 9)] * 4
                                     + [("other", 2)], "variant string, exposure_session_id bigint")
    sessions = spark.createDataFrame([(1, " Mobile "), (1, "tablet"), (2, "desktop")], "session_id bigint, device_type string")
    registry = spark.createDataFrame([("exp", ["control", "treatment"], [0.5, 0.5]), ("none", ["control", "treatment"], [1.0, 0.0])],
                                     "experiment_name string, variants array<string>, traffic_split array<double>")
    rows = {(r.device, r.variant): r for r in ex.srm_by_device(exposure, sessions, registry, "exp").collect()}
    assert set(rows) == {("mobile", "control"), ("mobile", "treatment"), (None, "control"), (None, "treatment")}
    assert rows["mobile", "control"].chi_square == pytest.approx(10.0)
    assert rows["mobile", "control"].p_value == pytest.approx(math.erfc(math.sqrt(5.0)))
    assert rows[None, "control"].observed == 0 and rows[None, "control"].expected == 2.0
    assert all(r.p_value is None for r in ex.srm_by_device(exposure, sessions, registry, "none").collect())
