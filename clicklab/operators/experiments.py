"""Experiment readouts over the outcome mart: summaries, tests, intervals, breakdowns.

Per-arm sufficient statistics (users, purchasers, sum of squares) come from one
aggregate; test statistics are column arithmetic on that one row, so no user-level
data ever reaches the driver.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clicklab.config import DEFAULT_EXPERIMENT_NAME, ExperimentSpec
from clicklab.functions import add_days, chi2_sf, micros_between, normal_quantile
from clicklab.functions import normal_two_sided_p, strip_ws, student_t_quantile, student_t_two_sided_p
from clicklab.functions.events import MICROS_PER_DAY
from clicklab.operators.skew import HOT_KEY_ROWS, salted_join


def _div(a: Column, b: Column) -> Column:
    return F.try_divide(a.cast("double"), b.cast("double"))


def conversion_summary(outcomes: DataFrame) -> DataFrame:
    """Per exact variant text (NULL left out): users, purchasers, rate, revenue per user."""
    return (outcomes.where(F.col("variant").isNotNull())
                    .groupBy("variant")
                    .agg(F.count(F.lit(1)).alias("users"),
                         F.sum("purchased").cast("bigint").alias("conversions"),
                         F.avg("revenue").alias("revenue_per_user"))
                    .select("variant", "users", "conversions",
                            _div(F.col("conversions"), F.col("users")).alias("conversion_rate"),
                            "revenue_per_user"))


def arm_statistics(outcomes: DataFrame, a: str, b: str, metric: str = "purchased",
                   arm_col: str = "variant") -> DataFrame:
    """One row of sufficient statistics for arms ``a`` (baseline) and ``b``."""
    y = F.col(metric).cast("double")
    in_a = F.col(arm_col) == F.lit(a)
    in_b = F.col(arm_col) == F.lit(b)
    return outcomes.agg(
        F.count_if(in_a).alias("n_a"), F.count_if(in_b).alias("n_b"),
        F.sum(F.when(in_a, y)).alias("x_a"), F.sum(F.when(in_b, y)).alias("x_b"),
        F.sum(F.when(in_a, y * y)).alias("q_a"), F.sum(F.when(in_b, y * y)).alias("q_b"),
    )


def _rate(x: str, n: str) -> Column:
    return F.when(F.col(n) > 0, F.col(x) / F.col(n))


def z_test_columns() -> dict[str, Column]:
    """Pooled two-proportion z-test from columns n_a, x_a, n_b, x_b."""
    p_a, p_b = _rate("x_a", "n_a"), _rate("x_b", "n_b")
    n = F.col("n_a") + F.col("n_b")
    pooled = F.when(n > 0, (F.coalesce("x_a", F.lit(0.0)) + F.coalesce("x_b", F.lit(0.0))) / n)
    ok = (F.col("n_a") > 0) & (F.col("n_b") > 0) & (pooled > 0) & (pooled < 1)
    se = F.sqrt(pooled * (F.lit(1.0) - pooled) * (F.lit(1.0) / F.col("n_a")
                                                 + F.lit(1.0) / F.col("n_b")))
    z = F.when(ok, (p_b - p_a) / se)
    return {"rate_a": p_a, "rate_b": p_b, "lift": p_b - p_a, "z_score": z,
            "p_value": normal_two_sided_p(z)}


def _var_samp(n: str, x: str, q: str) -> Column:
    return F.when(F.col(n) >= 2, (F.col(q) - F.col(x) * F.col(x) / F.col(n))
                  / (F.col(n) - F.lit(1)))


def interval_columns(alpha: float) -> dict[str, Column]:
    """Unpooled normal interval for the lift from n, x and sum-of-squares columns."""
    q = normal_quantile(1.0 - alpha / 2.0)
    lift = _rate("x_b", "n_b") - _rate("x_a", "n_a")
    se = F.sqrt(_var_samp("n_b", "x_b", "q_b") / F.col("n_b")
                + _var_samp("n_a", "x_a", "q_a") / F.col("n_a"))
    return {"lift": lift, "ci_low": lift - F.lit(q) * se, "ci_high": lift + F.lit(q) * se}


def two_proportion_z_test(outcomes: DataFrame, spec: ExperimentSpec = ExperimentSpec()) -> DataFrame:
    """Treatment against control: users, rates, absolute lift, pooled z, two-sided p.

    z and p are NULL when an arm is empty or the pooled rate is 0 or 1.
    """
    s = arm_statistics(outcomes, spec.control, spec.treatment)
    c = z_test_columns()
    return s.select(F.col("n_a").alias("control_users"), F.col("n_b").alias("treatment_users"),
                    c["rate_a"].alias("control_rate"), c["rate_b"].alias("treatment_rate"),
                    c["lift"].alias("lift"), c["z_score"].alias("z_score"),
                    c["p_value"].alias("p_value"))


def lift_confidence_interval(outcomes: DataFrame, alpha: float = 0.05,
                             spec: ExperimentSpec = ExperimentSpec()) -> DataFrame:
    """Lift with an unpooled normal interval using sample variances (divisor n - 1)."""
    s = arm_statistics(outcomes, spec.control, spec.treatment)
    c = interval_columns(alpha)
    return s.select(F.lit(float(alpha)).alias("alpha"), c["lift"].alias("lift"),
                    c["ci_low"].alias("ci_low"), c["ci_high"].alias("ci_high"))


def guardrail_bounce_test(outcomes: DataFrame, spec: ExperimentSpec = ExperimentSpec()) -> DataFrame:
    """Pooled z-test of the bounce rate; a difference above 0 means that treatment bounces
    more. NULL rules are those of :func:`two_proportion_z_test`."""
    c = z_test_columns()
    return arm_statistics(outcomes, spec.control, spec.treatment, "bounce").select(
        F.col("n_a").alias("control_users"), F.col("n_b").alias("treatment_users"),
        c["rate_a"].alias("control_bounce_rate"), c["rate_b"].alias("treatment_bounce_rate"),
        c["lift"].alias("difference"), c["z_score"].alias("z_score"), c["p_value"].alias("p_value"))


def revenue_welch_test(outcomes: DataFrame, alpha: float = 0.05,
                       spec: ExperimentSpec = ExperimentSpec()) -> DataFrame:
    """Welch's t-test and interval for revenue per user, whose variance differs by arm.

    An empty arm has no mean; an arm with fewer than two users gives no standard error, and
    a standard error of 0 gives no test.
    """
    def arm(label: str, k: str) -> list[Column]:
        y = F.when(F.col("variant") == F.lit(label), F.col("revenue"))
        return [F.count_if(F.col("variant") == F.lit(label)).alias(f"n_{k}"), F.avg(y).alias(f"m_{k}"),
                F.var_samp(y).alias(f"v_{k}")]

    # The quantile of a t distribution needs its degrees of freedom: one row on the driver.
    s = outcomes.agg(*arm(spec.control, "c"), *arm(spec.treatment, "t")).first()
    lift = se = t = dof = p = low = high = None
    if s.n_c and s.n_t:
        lift = s.m_t - s.m_c
    if min(s.n_c, s.n_t) >= 2:
        c, b = s.v_c / s.n_c, s.v_t / s.n_t
        se = (c + b) ** 0.5
        if se > 0:
            t, dof = lift / se, (c + b) ** 2 / (c ** 2 / (s.n_c - 1) + b ** 2 / (s.n_t - 1))
            p = student_t_two_sided_p(outcomes.sparkSession, t, dof)
            q = student_t_quantile(outcomes.sparkSession, 1 - alpha / 2, dof)
            low, high = lift - q * se, lift + q * se
    return outcomes.sparkSession.createDataFrame(
        [(s.n_c, s.n_t, s.m_c, s.m_t, lift, se, t, dof, p, low, high)],
        "control_users bigint, treatment_users bigint, control_mean double, treatment_mean double, lift double, "
        "std_error double, t_statistic double, degrees_of_freedom double, p_value double, ci_low double, ci_high double")


def ab_test_report(outcomes: DataFrame, alpha: float = 0.05,
                   spec: ExperimentSpec = ExperimentSpec()) -> DataFrame:
    """Per-variant summary rows, each carrying the z-test and the lift interval.

    The per-variant table is aggregated once more into a single row of arm
    statistics, read on the driver (one row) and attached as literals, so the
    statistics need neither a cross join nor a single-partition window.
    """
    y = F.col("purchased").cast("double")
    per = (outcomes.where(F.col("variant").isNotNull())
                   .groupBy("variant")
                   .agg(F.count(F.lit(1)).alias("users"),
                        F.sum("purchased").cast("bigint").alias("conversions"),
                        F.avg("revenue").alias("revenue_per_user"),
                        F.sum(y).alias("_x"), F.sum(y * y).alias("_q"))).cache()

    def arm(col: str, label: str) -> Column:
        return F.coalesce(F.sum(F.when(F.col("variant") == F.lit(label), F.col(col))), F.lit(0))

    row = per.agg(arm("users", spec.control).alias("n_a"), arm("users", spec.treatment).alias("n_b"),
                  arm("_x", spec.control).alias("x_a"), arm("_x", spec.treatment).alias("x_b"),
                  arm("_q", spec.control).alias("q_a"), arm("_q", spec.treatment).alias("q_b")).first()
    per = per.withColumns({k: F.lit(row[k]).cast("double" if k[0] != "n" else "bigint")
                           for k in ("n_a", "n_b", "x_a", "x_b", "q_a", "q_b")})
    z = z_test_columns()
    ci = interval_columns(alpha)
    return per.select("variant", "users", "conversions",
                      _div(F.col("conversions"), F.col("users")).alias("conversion_rate"),
                      "revenue_per_user", z["lift"].alias("lift"), z["z_score"].alias("z_score"),
                      z["p_value"].alias("p_value"), ci["ci_low"].alias("ci_low"),
                      ci["ci_high"].alias("ci_high"))


def metric_scorecard(outcomes: DataFrame) -> DataFrame:
    """Declared metrics per variant, each the mean of its mart column over exposed users."""
    return (outcomes.where(F.col("variant").isNotNull())
                    .groupBy("variant")
                    .agg(F.count(F.lit(1)).alias("users"),
                         F.avg("purchased").alias("purchase_conversion_rate"),
                         F.avg("add_to_cart").alias("add_to_cart_rate"),
                         F.avg("revenue").alias("revenue_per_user"),
                         F.avg("bounce").alias("bounce_rate"),
                         F.avg("avg_session_duration_seconds").alias("avg_session_duration"),
                         F.avg("retained_7d").alias("d7_retention")))


def funnel_by_variant(outcomes: DataFrame, spec: ExperimentSpec = ExperimentSpec()) -> DataFrame:
    """Four funnel steps per variant with step-to-step and overall rates.

    The flags are independent, so a later step can exceed an earlier one.
    """
    sums = (outcomes.where(F.col("variant").isNotNull())
                    .groupBy("variant")
                    .agg(F.count(F.lit(1)).alias("s1"),
                         F.sum("add_to_cart").cast("bigint").alias("s2"),
                         F.sum("begin_checkout").cast("bigint").alias("s3"),
                         F.sum("purchased").cast("bigint").alias("s4")))
    steps = [(spec.exposure_event, 1, "s1"), (spec.cart_event, 2, "s2"),
             (spec.checkout_event, 3, "s3"), (spec.purchase_event, 4, "s4")]
    rows = F.explode(F.array(*[
        F.struct(F.lit(name).alias("step"), F.lit(order).alias("step_order"),
                 F.col(col).alias("users"),
                 (F.lit(None).cast("bigint") if order == 1 else F.col(steps[order - 2][2]))
                 .alias("prev"))
        for name, order, col in steps])).alias("r")
    return (sums.select("variant", "s1", rows)
                .select("variant", "r.step", F.col("r.step_order").cast("int").alias("step_order"),
                        F.col("r.users").cast("bigint").alias("users"),
                        F.when(F.col("r.prev") > 0, F.col("r.users") / F.col("r.prev"))
                         .alias("rate_from_previous"),
                        _div(F.col("r.users"), F.col("s1")).alias("rate_from_view")))


def breakdown(outcomes: DataFrame, by: Column | str, name: str) -> DataFrame:
    """Conversion per variant and one more attribute; NULL attribute is a group."""
    return (outcomes.where(F.col("variant").isNotNull())
                    .groupBy("variant", F.col(by).alias(name) if isinstance(by, str) else by.alias(name))
                    .agg(F.count(F.lit(1)).alias("users"),
                         F.sum("purchased").cast("bigint").alias("conversions"))
                    .withColumn("conversion_rate", _div(F.col("conversions"), F.col("users"))))


def daily_conversion_by_variant(outcomes: DataFrame) -> DataFrame:
    """Conversion per variant by calendar day of first exposure."""
    return (breakdown(outcomes, F.to_date("exposure_ts"), "exposure_day")
            .select("exposure_day", "variant", "users", "conversions", "conversion_rate"))


def session_devices(raw_sessions: DataFrame) -> DataFrame:
    """Device per session, trimmed and lower-cased; the smallest where rows disagree."""
    return (raw_sessions.select(F.col("session_id").alias("exposure_session_id"),
                                F.lower(strip_ws("device_type")).alias("device"))
                        .groupBy("exposure_session_id").agg(F.min("device").alias("device")))


def conversion_by_device(outcomes: DataFrame, exposure: DataFrame,
                         raw_sessions: DataFrame) -> DataFrame:
    """Conversion per variant and device of the exposure session."""
    dev = session_devices(raw_sessions)
    sess = exposure.select("user_id", "exposure_session_id")
    joined = (outcomes.select("user_id", "variant", "purchased")
                      .join(sess, "user_id", "left")
                      .join(dev, "exposure_session_id", "left"))
    return breakdown(joined, "device", "device").select(
        "variant", "device", "users", "conversions", "conversion_rate")


def conversion_by_country(outcomes: DataFrame, raw_users: DataFrame) -> DataFrame:
    """Conversion per variant and user country (trimmed, upper-cased; NULL when the
    user's rows give different countries)."""
    ctry = (raw_users.select("user_id", F.upper(strip_ws("country")).alias("c"))
                     .groupBy("user_id")
                     .agg(F.min("c").alias("lo"), F.max("c").alias("hi"))
                     .select("user_id", F.when(F.col("lo") == F.col("hi"), F.col("lo"))
                             .alias("country")))
    joined = outcomes.join(ctry, "user_id", "left")
    return breakdown(joined, "country", "country").select(
        "variant", "country", "users", "conversions", "conversion_rate")


def conversion_summary_during_run(outcomes: DataFrame, registry: DataFrame,
                                  experiment_name: str = DEFAULT_EXPERIMENT_NAME) -> DataFrame:
    """Conversion summary of users whose first exposure falls in the planned run.

    The registry holds one row per experiment name; its planned bounds are read once
    and applied as literal filters.
    """
    row = (registry.where(F.col("experiment_name") == F.lit(experiment_name))
                   .select("start_ts", "end_ts").first())
    if row is None:
        raise ValueError(f"experiment {experiment_name!r} is not in the registry")
    def instant(v):   # zone-less value, passed as text so no zone conversion applies
        return F.lit(v.isoformat(sep=" ")).cast("timestamp_ntz")
    keep = F.col("exposure_ts") >= instant(row["start_ts"])
    if row["end_ts"] is not None:
        keep = keep & (F.col("exposure_ts") < instant(row["end_ts"]))
    return conversion_summary(outcomes.where(keep))


def _days_since(t0: str, ts: str) -> Column:
    """Whole 24-hour periods from ``t0`` to ``ts`` (exact integer arithmetic)."""
    return F.floor(micros_between(t0, ts) / F.lit(MICROS_PER_DAY))


def conversion_by_window_length(clean: DataFrame, exposure: DataFrame, max_days: int = 14,
                                spec: ExperimentSpec = ExperimentSpec(),
                                hot_key_rows: int = HOT_KEY_ROWS) -> DataFrame:
    """Conversion per variant for outcome windows of 1..max_days days.

    Each user's first purchase at or after exposure is found once; the window lengths
    then become conditional counts in a single per-variant aggregate.
    """
    exp = exposure.where(F.col("variant").isNotNull()).select("user_id", "variant", "exposure_ts")
    buys = clean.where(F.col("event_name") == F.lit(spec.purchase_event)).select(
        "user_id", "event_ts", "event_id")
    first = (salted_join(buys, exp.select("user_id", "exposure_ts"), "user_id",
                         salt_cols=["event_id", "event_ts"], min_rows=hot_key_rows)
             .where(F.col("event_ts") >= F.col("exposure_ts"))
             .groupBy("user_id").agg(F.min(micros_between("exposure_ts", "event_ts")).alias("d")))
    per = exp.join(first, "user_id", "left")
    aggs = [F.count(F.lit(1)).alias("users")] + [
        F.count_if(F.col("d") < F.lit(n * MICROS_PER_DAY)).alias(f"c{n}")
        for n in range(1, max_days + 1)]
    sums = per.groupBy("variant").agg(*aggs)
    rows = F.explode(F.array(*[F.struct(F.lit(n).alias("n"), F.col(f"c{n}").alias("c"))
                               for n in range(1, max_days + 1)])).alias("r")
    return (sums.select("variant", "users", rows)
                .select(F.col("r.n").cast("int").alias("window_days"), "variant", "users",
                        F.col("r.c").cast("bigint").alias("conversions"),
                        _div(F.col("r.c"), F.col("users")).alias("conversion_rate")))


def retention_curve(clean: DataFrame, exposure: DataFrame, max_day: int = 14,
                    hot_key_rows: int = HOT_KEY_ROWS) -> DataFrame:
    """Day-k return rate after first exposure, k = 1..max_day, per variant.

    A user returns on day k with any event in [t0 + k days, t0 + k + 1 days).
    Distinct (user, k) pairs are reduced before their shuffle.
    """
    exp = exposure.where(F.col("variant").isNotNull()).select("user_id", "variant", "exposure_ts")
    ev = clean.select("user_id", "event_ts", "event_id")
    hits = (salted_join(ev, exp, "user_id", salt_cols=["event_id", "event_ts"],
                        min_rows=hot_key_rows)
            .withColumn("day", _days_since("exposure_ts", "event_ts"))
            .where((F.col("day") >= 1) & (F.col("day") <= max_day))
            .select("user_id", "variant", "day").distinct()
            .groupBy("variant", "day").agg(F.count(F.lit(1)).alias("retained")))
    users = exp.groupBy("variant").agg(F.count(F.lit(1)).alias("users"))
    grid = users.select("variant", "users",
                        F.explode(F.sequence(F.lit(1), F.lit(max_day))).alias("day"))
    return (grid.join(hits, ["variant", "day"], "left")
                .select("variant", F.col("day").cast("int").alias("day"), "users",
                        F.coalesce("retained", F.lit(0)).cast("bigint").alias("retained"),
                        _div(F.coalesce("retained", F.lit(0)), F.col("users"))
                        .alias("retention_rate")))


def hash_bucket(name: Column | str, user_id: Column | str) -> Column:
    """Deterministic bucket in [0, 1): first 8 hex digits of md5('name:user_id') / 2^32."""
    name = F.col(name) if isinstance(name, str) and name != "" else name
    text = F.concat(name, F.lit(":"), F.col(user_id).cast("string")
                    if isinstance(user_id, str) else user_id.cast("string"))
    return (F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("double")
            / F.lit(float(2 ** 32)))


def variant_of_bucket(bucket: str) -> Column:
    """The first of ``variants`` whose cumulative share of ``traffic_split`` exceeds the
    bucket; the last one if none does."""
    cum = F.transform(F.col("traffic_split"), lambda x, i: F.aggregate(
        F.slice(F.col("traffic_split"), 1, i + 1), F.lit(0.0), lambda a, b: a + b))
    pos = F.array_position(F.transform(cum, lambda c: c > F.col(bucket)), True)
    return F.element_at(F.col("variants"), F.when(pos > 0, pos).otherwise(F.size("variants")).cast("int"))


def assign_variants(users: DataFrame, registry: DataFrame,
                    experiment_name: str = DEFAULT_EXPERIMENT_NAME) -> DataFrame:
    """One arm per distinct user by hashing, following the registry's traffic split.

    The arm is the first variant whose cumulative share exceeds the bucket (the last
    one if none does). Depends only on user id and experiment name, never on row order
    or partitioning. Registry names are unique, so the broadcast holds one row.
    """
    reg = F.broadcast(registry.where(F.col("experiment_name") == F.lit(experiment_name))
                      .select("experiment_name", "variants", "traffic_split"))
    ids = users.select("user_id").where(F.col("user_id").isNotNull()).distinct()
    return (ids.withColumn("experiment_name", F.lit(experiment_name))
               .join(reg, "experiment_name", "inner")
               .withColumn("bucket", hash_bucket(F.col("experiment_name"), "user_id"))
               .withColumn("variant", variant_of_bucket("bucket"))
               .select("experiment_name", "user_id", "bucket", "variant"))


def aa_test(outcomes: DataFrame, salt: str = "aa") -> DataFrame:
    """A/A check: hash users into stand-in arms a/b, ignore the real variant, z-test."""
    arms = outcomes.withColumn(
        "_arm", F.when(hash_bucket(F.lit(salt), "user_id") < 0.5, F.lit("a")).otherwise(F.lit("b")))
    s = arm_statistics(arms, "a", "b", arm_col="_arm")
    c = z_test_columns()
    return s.select(F.col("n_a").alias("a_users"), F.col("n_b").alias("b_users"),
                    c["rate_a"].alias("a_rate"), c["rate_b"].alias("b_rate"),
                    c["lift"].alias("lift"), c["z_score"].alias("z_score"),
                    c["p_value"].alias("p_value"))


def sample_ratio_mismatch(exposure: DataFrame, registry: DataFrame,
                          experiment_name: str = DEFAULT_EXPERIMENT_NAME) -> DataFrame:
    """Chi-square test of exposed users per arm against the planned split. Users of an arm
    with a planned share of 0 count in the total; the arm itself adds nothing to the sum, as
    none are expected there."""
    reg = (registry.where(F.col("experiment_name") == F.lit(experiment_name))
                   .select(F.posexplode(F.arrays_zip("variants", "traffic_split")).alias("i", "z"))
                   .select("i", F.col("z.variants").alias("variant"),
                           F.col("z.traffic_split").alias("planned_share")))
    counts = exposure.groupBy("variant").agg(F.count(F.lit(1)).alias("observed"))
    per = (F.broadcast(reg).join(counts, "variant", "left")
           .withColumn("observed", F.coalesce("observed", F.lit(0)).cast("bigint"))).cache()
    # One row per registry arm: the totals are read on the driver as one row.
    tot = per.agg(F.sum("observed").alias("total"), F.count(F.lit(1)).alias("k")).first()
    total, k = int(tot["total"] or 0), int(tot["k"])
    per = per.withColumn("expected", F.lit(float(total)) * F.col("planned_share"))
    chi = None
    if total > 0:
        chi = float(per.agg(F.sum(F.coalesce(F.try_divide(F.pow(F.col("observed") - F.col("expected"), 2),
                                                          F.col("expected")), F.lit(0.0))).alias("c")).first()["c"])
    chi_col = F.lit(chi).cast("double")
    return per.select("variant", F.col("planned_share").cast("double"), "observed",
                      F.col("expected").cast("double"),
                      chi_col.alias("chi_square"),
                      chi2_sf(chi_col, F.lit(float(k - 1))).alias("p_value"))


def srm_by_device(exposure: DataFrame, raw_sessions: DataFrame, registry: DataFrame,
                  experiment_name: str = DEFAULT_EXPERIMENT_NAME) -> DataFrame:
    """Chi-square test of exposed users against the planned split, for each device of the
    exposure session (NULL is a group). A planned share of 0 leaves the test NULL."""
    plan = registry.where(F.col("experiment_name") == F.lit(experiment_name)).first()
    if plan is None:
        raise ValueError(f"experiment {experiment_name!r} is not in the registry")
    arms = list(zip(plan["variants"], plan["traffic_split"]))
    counts = (exposure.where(F.col("variant").isin(*plan["variants"]))
                      .join(session_devices(raw_sessions), "exposure_session_id", "left")
                      .groupBy("device")
                      .agg(F.count(F.lit(1)).alias("_all"),
                           *[F.count_if(F.col("variant") == F.lit(v)).alias(f"_n{i}") for i, (v, _) in enumerate(arms)]))
    chi = F.lit(0.0) if all(share for _, share in arms) else F.lit(None).cast("double")
    for i, (_, share) in enumerate(arms):
        expected = F.col("_all") * F.lit(float(share))
        chi = chi + F.try_divide(F.pow(F.col(f"_n{i}") - expected, F.lit(2.0)), expected)
    rows = F.explode(F.array(*[
        F.struct(F.lit(v).alias("variant"), F.lit(float(share)).alias("planned_share"), F.col(f"_n{i}").alias("observed"),
                 (F.col("_all") * F.lit(float(share))).alias("expected")) for i, (v, share) in enumerate(arms)]))
    return (counts.select("device", chi.alias("chi_square"), rows.alias("arm"))
                  .select("device", "arm.*", "chi_square", chi2_sf("chi_square", len(arms) - 1).alias("p_value")))


def category_revenue_by_variant(clean: DataFrame, exposure: DataFrame, products: DataFrame,
                                spec: ExperimentSpec = ExperimentSpec(),
                                hot_key_rows: int = HOT_KEY_ROWS) -> DataFrame:
    """In-window purchases, units and net revenue per variant and product category.

    Purchases are reduced to (variant, product) before the catalogue join, so popular
    products never concentrate raw rows in one task.
    """
    exp = exposure.where(F.col("variant").isNotNull()).select("user_id", "variant", "exposure_ts")
    buys = clean.where(F.col("event_name") == F.lit(spec.purchase_event)).select(
        "user_id", "event_id", "event_ts", "product_id", "quantity", "net_revenue")
    w_end = add_days("exposure_ts", spec.window_days)
    per_product = (salted_join(buys, exp, "user_id", salt_cols=["event_id", "event_ts"],
                               min_rows=hot_key_rows)
                   .where((F.col("event_ts") >= F.col("exposure_ts")) & (F.col("event_ts") < w_end))
                   .groupBy("variant", "product_id")
                   .agg(F.count(F.lit(1)).alias("purchases"),
                        F.sum("quantity").alias("units"),
                        F.sum("net_revenue").alias("revenue")))
    cat = (products.where(F.col("product_id").isNotNull())
                   .groupBy("product_id").agg(F.min("category").alias("category")))
    return (per_product.join(cat, "product_id", "left")
                       .groupBy("variant", "category")
                       .agg(F.sum("purchases").cast("bigint").alias("purchases"),
                            F.coalesce(F.sum("units"), F.lit(0)).cast("bigint").alias("units"),
                            F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("revenue")))


def approx_quantiles(df: DataFrame, group: str, value: str, count_name: str, value_name: str,
                     quantiles=(0.5, 0.9, 0.99), accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles per group with exact group sizes.

    ``percentile_approx`` keeps a bounded sketch per group (relative rank error
    1/accuracy), merged across partitions, so no group is ever sorted in one task.
    """
    qs = [float(q) for q in quantiles]
    agg = (df.groupBy(group)
             .agg(F.count(F.lit(1)).alias(count_name),
                  F.percentile_approx(value, qs, accuracy).alias("_v")))
    return (agg.select(group, count_name,
                       F.posexplode(F.col("_v")).alias("_i", value_name))
               .select(group, F.element_at(F.array(*[F.lit(q) for q in qs]),
                                           F.col("_i") + 1).alias("quantile"),
                       count_name, F.col(value_name).cast("double").alias(value_name)))


def approx_revenue_quantiles(outcomes: DataFrame) -> DataFrame:
    """Median, p90 and p99 of in-window revenue among purchasing users per variant."""
    buyers = outcomes.where(F.col("variant").isNotNull() & (F.col("purchased") == 1))
    return approx_quantiles(buyers, "variant", "revenue", "buyers", "revenue")


def approx_session_duration_quantiles(sessions: DataFrame, staged_assignments: DataFrame) -> DataFrame:
    """Median, p90 and p99 of session duration per variant of the session's user."""
    arms = staged_assignments.where(F.col("variant").isNotNull()).select("user_id", "variant")
    s = (sessions.where(F.col("session_duration_seconds").isNotNull())
                 .select("user_id", "session_duration_seconds")
                 .join(arms, "user_id", "inner"))
    return approx_quantiles(s, "variant", "session_duration_seconds", "sessions",
                            "duration_seconds")


def experiment_exposures(clean: DataFrame, registry: DataFrame) -> DataFrame:
    """(experiment_name, user_id, exposure_ts): each user's first event that makes them
    eligible within each experiment's run, ``[start_ts, end_ts)`` or open-ended.

    Every event meets all experiments in one pass. The registry is broadcast: it has a row
    for each experiment, which people write.
    """
    runs = F.broadcast(registry.select("experiment_name", "start_ts", "end_ts", F.col("eligibility_event").alias("event_name")))
    running = (F.col("event_ts") >= F.col("start_ts")) & (F.col("end_ts").isNull() | (F.col("event_ts") < F.col("end_ts")))
    return (clean.join(runs, "event_name").where(running)
                 .groupBy("experiment_name", "user_id").agg(F.min("event_ts").alias("exposure_ts")))


def experiment_arms(exposures: DataFrame, assignments: DataFrame, users: DataFrame, registry: DataFrame) -> DataFrame:
    """``exposures`` with each user's ``variant`` in that experiment; users without one go.

    An experiment that the assignment log names takes its arms from there: per user the
    earliest row, then the smallest variant. The others hash every known user into an arm.
    ``assignments`` are typed rows, not yet reduced to one for each user.
    """
    logged = F.broadcast(assignments.select("experiment_name").distinct().join(registry.select("experiment_name"), "experiment_name", "left_semi"))
    order = [c for name in ("assignment_ts", "variant") for c in (F.col(name).isNull().alias(f"no_{name}"), F.col(name))]
    arms = (assignments.where(F.col("user_id").isNotNull()).groupBy("experiment_name", "user_id")
                       .agg(F.min(F.struct(*order)).alias("_first")).select("experiment_name", "user_id", "_first.variant"))
    known = exposures.join(logged, "experiment_name", "left_anti").join(users.select("user_id").distinct(), "user_id", "left_semi")
    hashed = (known.join(F.broadcast(registry.select("experiment_name", "variants", "traffic_split")), "experiment_name")
                   .withColumn("_bucket", hash_bucket(F.col("experiment_name"), "user_id"))
                   .select(*exposures.columns, variant_of_bucket("_bucket").alias("variant")))
    return (exposures.join(arms, ["experiment_name", "user_id"]).select(*exposures.columns, "variant")
                     .unionByName(hashed))


def readout_all_experiments(exposed: DataFrame, clean: DataFrame, registry: DataFrame,
                            spec: ExperimentSpec = ExperimentSpec()) -> DataFrame:
    """Users, purchasers and conversion of every variant of every experiment, each tested
    against the experiment's first variant. ``exposed`` comes from :func:`experiment_arms`.

    Purchases are looked up for each exposure, so a user in several experiments counts in
    each, and events never multiply.
    """
    bought = clean.where(F.col("event_name") == F.lit(spec.purchase_event)).select(
        F.col("user_id").alias("_buyer"), F.col("event_ts").alias("_bought"))
    in_window = ((F.col("user_id") == F.col("_buyer")) & (F.col("_bought") >= F.col("exposure_ts"))
                 & (F.col("_bought") < add_days("exposure_ts", spec.window_days)))
    arm = ["experiment_name", "variant"]
    counts = (exposed.select(*arm, F.lit(1).alias("_user"), F.lit(0).alias("_buys"))
                     .unionByName(exposed.join(bought, in_window, "left_semi").select(*arm, F.lit(0).alias("_user"), F.lit(1).alias("_buys")))
                     .groupBy(*arm).agg(F.sum("_user").alias("n_b"), F.sum("_buys").alias("x_b")))
    listed = registry.select("experiment_name", "experiment_id", F.posexplode("variants").alias("_place", "variant"))
    first = Window.partitionBy("experiment_name").orderBy("_place")              # a row for each variant
    rows = (listed.join(counts, arm, "left")
                  .withColumns({"n_b": F.coalesce("n_b", F.lit(0)), "x_b": F.coalesce("x_b", F.lit(0)).cast("double")})
                  .withColumns({"n_a": F.first("n_b").over(first), "x_a": F.first("x_b").over(first)}))
    test = z_test_columns()
    return rows.select("experiment_name", "experiment_id", "variant", F.col("n_b").alias("users"),
                       F.col("x_b").cast("bigint").alias("conversions"), test["rate_b"].alias("conversion_rate"),
                       *(F.when(F.col("_place") > 0, test[c]).alias(c) for c in ("lift", "z_score", "p_value")))


def ordered_funnel(clean: DataFrame, exposure: DataFrame, spec: ExperimentSpec = ExperimentSpec(),
                   hot_key_rows: int = HOT_KEY_ROWS) -> DataFrame:
    """Per variant, the users who reach each funnel step after the one before, within the
    outcome window, and the median seconds that the step took them.

    A user's events are first reduced to one row per instant, which bounds what is put in
    order: event times are whole seconds. Steps at one instant may follow each other.
    """
    steps = [spec.exposure_event, spec.cart_event, spec.checkout_event, spec.purchase_event]
    exposed = exposure.where(F.col("variant").isNotNull()).select("user_id", "variant", "exposure_ts")
    events = clean.where(F.col("event_name").isin(steps[1:])).select("user_id", "event_ts", "event_name", "event_id")
    instants = (salted_join(events, exposed, "user_id", salt_cols=["event_id", "event_ts"], min_rows=hot_key_rows)
                .where((F.col("event_ts") >= F.col("exposure_ts")) & (F.col("event_ts") < add_days("exposure_ts", spec.window_days)))
                .groupBy("user_id", "event_ts")
                .agg(*(F.max(F.col("event_name") == F.lit(name)).alias(f"_{k}") for k, name in enumerate(steps[1:], 1))))
    so_far = Window.partitionBy("user_id").orderBy("event_ts")
    for k in (2, 3):
        instants = instants.withColumn(f"_{k}", F.col(f"_{k}") & F.max(f"_{k - 1}").over(so_far))
    reached = instants.groupBy("user_id").agg(*(F.min(F.when(F.col(f"_{k}"), F.col("event_ts"))).alias(f"at_{k}") for k in (1, 2, 3)))
    users = exposed.withColumnRenamed("exposure_ts", "at_0").join(reached, "user_id", "left")
    # At most as many different numbers of seconds as the window has, so exact medians are cheap.
    per = users.groupBy("variant").agg(
        *(F.count(f"at_{k}").alias(f"n_{k}") for k in range(4)),
        *(F.median(micros_between(f"at_{k - 1}", f"at_{k}") / F.lit(1e6)).alias(f"s_{k}") for k in (1, 2, 3)))
    none = F.lit(None).cast("double")
    rows = F.explode(F.array(*(F.struct(
        F.lit(name).alias("step"), F.lit(k + 1).alias("step_order"), F.col(f"n_{k}").alias("users"),
        (_div(F.col(f"n_{k}"), F.col(f"n_{k - 1}")) if k else none).alias("rate_from_previous"),
        (F.col(f"s_{k}") if k else none).alias("median_seconds")) for k, name in enumerate(steps))))
    return per.select("variant", rows.alias("row")).select("variant", "row.*")


def adjusted_conversion_lift(clean: DataFrame, outcomes: DataFrame, days: int = 28, alpha: float = 0.05,
                             spec: ExperimentSpec = ExperimentSpec(), hot_key_rows: int = HOT_KEY_ROWS) -> DataFrame:
    """Conversion lift adjusted for the number of events in the ``days`` before exposure.

    What activity explains of a user's purchase is taken off, by the slope within the arms.
    As exposure can't change earlier activity, the lift stays unbiased and its error
    shrinks. An empty arm leaves only the counts; an arm of one user has no errors.
    """
    arms = (outcomes.where(F.col("variant").isin(spec.control, spec.treatment))
                    .select("user_id", "variant", "exposure_ts", F.col("purchased").cast("double").alias("y")))
    before = (F.col("event_ts") < F.col("exposure_ts")) & (F.col("event_ts") >= add_days("exposure_ts", -days))
    active = (salted_join(clean.select("user_id", "event_id", "event_ts"), arms.select("user_id", "exposure_ts"), "user_id",
                          salt_cols=["event_id", "event_ts"], min_rows=hot_key_rows)
              .where(before).groupBy("user_id").agg(F.count(F.lit(1)).alias("x")))
    users = arms.join(active, "user_id", "left").withColumn("x", F.coalesce("x", F.lit(0)).cast("double"))

    def arm(label: str, k: str) -> list[Column]:
        x, y = (F.when(F.col("variant") == F.lit(label), F.col(c)) for c in "xy")
        return [F.count(y).alias(f"n_{k}"), F.avg(x).alias(f"x_{k}"), F.avg(y).alias(f"y_{k}"),
                F.var_pop(x).alias(f"xx_{k}"), F.var_pop(y).alias(f"yy_{k}"), F.covar_pop(x, y).alias(f"xy_{k}")]

    def both(moment: str) -> Column:
        return F.col("n_c") * F.col(f"{moment}_c") + F.col("n_t") * F.col(f"{moment}_t")

    def error(slope: Column) -> Column:
        """Of the difference of means of y - slope * x; NULL for an arm of one user. Rounding
        may leave a variance of zero just below it."""
        share = [F.try_divide(F.col(f"yy_{k}") - 2 * slope * F.col(f"xy_{k}") + slope * slope * F.col(f"xx_{k}"), F.col(f"n_{k}") - 1)
                 for k in "ct"]
        return F.sqrt(F.when(share[0] + share[1] < 0, 0.0).otherwise(share[0] + share[1]))

    slope, lift = F.col("slope"), F.col("y_t") - F.col("y_c")
    q = normal_quantile(1.0 - alpha / 2.0)
    return (users.agg(*arm(spec.control, "c"), *arm(spec.treatment, "t"))
                 .withColumn("slope", F.when(both("xx") > 0, both("xy") / both("xx")).when(both("xx") == 0, 0.0))
                 .select(F.col("n_c").alias("control_users"), F.col("n_t").alias("treatment_users"), lift.alias("lift"), "slope",
                         (lift - slope * (F.col("x_t") - F.col("x_c"))).alias("adjusted_lift"),
                         error(F.lit(0.0) * slope).alias("unadjusted_std_error"), error(slope).alias("std_error"))
                 .withColumns({"ci_low": F.col("adjusted_lift") - F.lit(q) * F.col("std_error"),
                               "ci_high": F.col("adjusted_lift") + F.lit(q) * F.col("std_error")}))


def monitor_lift_daily(outcomes: DataFrame, tau: float = 0.01, spec: ExperimentSpec = ExperimentSpec()) -> DataFrame:
    """The conversion lift after each day on which users' outcome windows end, with a p-value
    that stays valid however often it is read.

    It is a mixture sequential ratio test: the evidence against no lift, averaged over
    normal lifts with standard deviation ``tau``, exceeds 1 / alpha on any day with a chance
    of alpha at most. Users are summed by day first; only days are put in order.
    """
    labels = {"c": spec.control, "t": spec.treatment}
    daily = (outcomes.where(F.col("variant").isin(*labels.values()))
                     .groupBy(F.to_date(add_days("exposure_ts", spec.window_days)).alias("day"))
                     .agg(*(F.count_if(F.col("variant") == F.lit(v)).alias(f"n_{k}") for k, v in labels.items()),
                          *(F.sum(F.when(F.col("variant") == F.lit(v), F.col("purchased")).otherwise(0)).alias(f"x_{k}") for k, v in labels.items())))
    so_far = Window.orderBy("day")
    sums = daily.select("day", *(F.sum(c).over(so_far).alias(c) for c in ("n_c", "n_t", "x_c", "x_t")))
    rates = sums.withColumns({f"p_{k}": _rate(f"x_{k}", f"n_{k}") for k in labels})
    lift, t2 = F.col("p_t") - F.col("p_c"), float(tau) ** 2
    v = sum((F.col(f"p_{k}") * (1 - F.col(f"p_{k}")) / F.col(f"n_{k}") for k in labels), F.lit(0.0))
    against = F.when(v > 0, F.sqrt((v + t2) / v) * F.exp(-t2 * lift * lift / (2 * v * (v + t2)))).otherwise(1.0)
    return (rates.select("day", F.col("n_c").alias("control_users"), F.col("n_t").alias("treatment_users"),
                         F.col("p_c").alias("control_rate"), F.col("p_t").alias("treatment_rate"), lift.alias("lift"),
                         F.least(F.lit(1.0), against).alias("p_value"))
                 .withColumn("p_value", F.min("p_value").over(so_far)))


def revenue_quantile_lift(outcomes: DataFrame, quantiles: tuple[float, ...] = (0.5, 0.75, 0.9), draws: int = 10_000,
                          alpha: float = 0.05, spec: ExperimentSpec = ExperimentSpec()) -> DataFrame:
    """Difference between the arms in revenue per buyer at each quantile, with the interval
    that holds the middle ``1 - alpha`` of the differences when buyers are redrawn.

    No buyer is redrawn one by one. The k-th smallest of n uniform numbers has a beta
    distribution, so a draw from it tells which buyer takes the quantile's place in a
    redrawn arm. These places are looked up in the arms' distinct amounts, and depend on
    the number of buyers only, so that reruns agree.
    """
    arms = {"control": spec.control, "treatment": spec.treatment}
    amounts = (outcomes.where((F.col("purchased") == 1) & F.col("variant").isin(*arms.values()))
                       .groupBy("variant", "revenue").agg(F.count(F.lit(1)).alias("n")))
    buyers = {r.variant: r.n for r in amounts.groupBy("variant").agg(F.sum("n").alias("n")).collect()}     # two rows
    rng, places = np.random.default_rng(20250101), []
    for label in arms.values():
        n = buyers.get(label, 0)
        for q in quantiles if n else ():
            k = min(n, max(1, int(np.ceil(round(q * n, 6)))))
            drawn = np.minimum(np.floor(rng.beta(k, n - k + 1, draws) * n).astype(int) + 1, n)
            places.append(pd.DataFrame({"variant": label, "quantile": q, "draw": np.arange(draws + 1), "place": [k, *drawn]}))
    schema = "variant string, quantile double, draw long, place long"
    spark = outcomes.sparkSession
    places = spark.createDataFrame(pd.concat(places), schema) if places else spark.createDataFrame([], schema)
    # An amount takes the places up to the number of buyers who don't exceed it.
    upto = amounts.select("variant", F.sum("n").over(Window.partitionBy("variant").orderBy("revenue")).alias("place"), "revenue")
    after = Window.partitionBy("variant").orderBy("place", F.col("revenue").isNotNull()).rowsBetween(0, Window.unboundedFollowing)
    found = (places.unionByName(upto, allowMissingColumns=True)
                   .withColumn("revenue", F.first("revenue", ignorenulls=True).over(after)).where("draw is not null"))
    both = found.groupBy("quantile", "draw").agg(*(F.max(F.when(F.col("variant") == F.lit(v), F.col("revenue"))).alias(k) for k, v in arms.items()))
    difference, exact = F.col("treatment") - F.col("control"), F.col("draw") == 0
    results = both.groupBy("quantile").agg(
        *(F.max(F.when(exact, F.col(k))).alias(f"{k}_revenue") for k in arms), F.max(F.when(exact, difference)).alias("difference"),
        F.percentile(F.when(~exact, difference), F.array(F.lit(alpha / 2), F.lit(1 - alpha / 2))).alias("ci"))
    rows = spark.createDataFrame([(q, *(buyers.get(v, 0) for v in arms.values())) for q in quantiles],
                                 "quantile double, control_buyers long, treatment_buyers long")
    return rows.join(results, "quantile", "left").select(
        *rows.columns, "control_revenue", "treatment_revenue", "difference", F.col("ci")[0].alias("ci_low"), F.col("ci")[1].alias("ci_high"))
