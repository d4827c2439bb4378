"""Experiment readouts from the raw tables: summaries, tests, breakdowns and checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklab.config import DEFAULT_EXPERIMENT_NAME, ExperimentSpec
from clicklab.operators import experiments as ex
from clicklab.operators import regression as rg
from clicklab.operators.staging import cast_assignments
from clicklab.plans import pipeline
from clicklab.sources import read_table


def conversion_summary(spark: SparkSession, root: str,
                       spec: ExperimentSpec = ExperimentSpec()) -> DataFrame:
    """Exposed users, purchasers, conversion rate and revenue per user, per variant."""
    return ex.conversion_summary(pipeline.outcomes(spark, root, spec))


def two_proportion_z_test(spark: SparkSession, root: str,
                          spec: ExperimentSpec = ExperimentSpec()) -> DataFrame:
    """Pooled two-sided z-test of purchase conversion, treatment against control."""
    return ex.two_proportion_z_test(pipeline.outcomes(spark, root, spec), spec)


def lift_confidence_interval(spark: SparkSession, root: str, alpha: float = 0.05,
                             spec: ExperimentSpec = ExperimentSpec()) -> DataFrame:
    """Unpooled normal interval for the absolute lift."""
    return ex.lift_confidence_interval(pipeline.outcomes(spark, root, spec), alpha, spec)


def guardrail_bounce_test(spark: SparkSession, root: str,
                          spec: ExperimentSpec = ExperimentSpec()) -> DataFrame:
    """Two-sided test of the bounce rate, a guardrail, treatment against control."""
    return ex.guardrail_bounce_test(pipeline.outcomes(spark, root, spec), spec)


def revenue_welch_test(spark: SparkSession, root: str, alpha: float = 0.05,
                       spec: ExperimentSpec = ExperimentSpec()) -> DataFrame:
    """Welch's t-test and interval for revenue per user."""
    return ex.revenue_welch_test(pipeline.outcomes(spark, root, spec), alpha, spec)


def decision_report(spark: SparkSession, warehouse, alpha: float = 0.05,
                    spec: ExperimentSpec = ExperimentSpec()) -> DataFrame:
    """Lift, test, interval, adjusted odds ratio and whether to ship, in one row.

    It reads nothing but the outcome mart that was published to ``warehouse`` (an error if
    there is none), so events that arrive later count once the mart is published again.
    """
    outcomes = warehouse.read(spark, "user_outcomes")
    fit = rg.fit_logit(outcomes, rg.default_features(spec.treatment))
    odds = rg.odds_ratio(spark, fit, "is_treatment", alpha).first()
    s = ex.arm_statistics(outcomes, spec.control, spec.treatment)
    z, ci = ex.z_test_columns(), ex.interval_columns(alpha)
    ship = (z["lift"] > 0) & (z["p_value"] < F.lit(0.05))
    return s.select(F.col("n_a").alias("control_users"), F.col("n_b").alias("treatment_users"),
                    z["rate_a"].alias("control_rate"), z["rate_b"].alias("treatment_rate"), z["lift"].alias("lift"),
                    z["p_value"].alias("p_value"), ci["ci_low"].alias("ci_low"), ci["ci_high"].alias("ci_high"),
                    F.lit(odds.odds_ratio).alias("odds_ratio"), F.lit(odds.p_value).alias("odds_ratio_p_value"),
                    F.when(ship, "ship").otherwise("do not ship").alias("decision"))


def ab_test_report(spark: SparkSession, root: str, alpha: float = 0.05,
                   spec: ExperimentSpec = ExperimentSpec()) -> DataFrame:
    """Per-variant summary with the z-test and the lift interval on every row."""
    return ex.ab_test_report(pipeline.outcomes(spark, root, spec), alpha, spec)


def ordered_funnel(spark: SparkSession, root: str,
                   spec: ExperimentSpec = ExperimentSpec()) -> DataFrame:
    """Users who go through the funnel's steps in order, and how long each step takes."""
    return ex.ordered_funnel(*pipeline.exposed_events(spark, root, spec), spec)


def adjusted_conversion_lift(spark: SparkSession, root: str, days: int = 28, alpha: float = 0.05,
                             spec: ExperimentSpec = ExperimentSpec()) -> DataFrame:
    """Conversion lift adjusted for how active users were before exposure."""
    clean, _, outcomes = pipeline.marts_from_raw(spark, root, spec)
    return ex.adjusted_conversion_lift(clean, outcomes, days, alpha, spec)


def monitor_lift_daily(spark: SparkSession, root: str, tau: float = 0.01,
                       spec: ExperimentSpec = ExperimentSpec()) -> DataFrame:
    """Day-by-day conversion lift with a p-value that may be read every day."""
    return ex.monitor_lift_daily(pipeline.outcomes(spark, root, spec), tau, spec)


def revenue_quantile_lift(spark: SparkSession, root: str,
                          spec: ExperimentSpec = ExperimentSpec()) -> DataFrame:
    """Difference between the arms in typical and high spending per buyer."""
    buyers = pipeline.outcomes(spark, root, spec).where("purchased = 1").select("variant", "purchased", "revenue")
    return ex.revenue_quantile_lift(pipeline.snapshot(buyers, "buyers"), spec=spec)


def metric_scorecard(spark: SparkSession, root: str,
                     spec: ExperimentSpec = ExperimentSpec()) -> DataFrame:
    """Primary, secondary and guardrail metrics per variant."""
    return ex.metric_scorecard(pipeline.outcomes(spark, root, spec))


def funnel_by_variant(spark: SparkSession, root: str,
                      spec: ExperimentSpec = ExperimentSpec()) -> DataFrame:
    """Users reaching each funnel step in the window, with step and overall rates."""
    return ex.funnel_by_variant(pipeline.outcomes(spark, root, spec), spec)


def daily_conversion_by_variant(spark: SparkSession, root: str,
                                spec: ExperimentSpec = ExperimentSpec()) -> DataFrame:
    """Conversion per variant by day of first exposure."""
    return ex.daily_conversion_by_variant(pipeline.outcomes(spark, root, spec))


def conversion_by_device(spark: SparkSession, root: str,
                         spec: ExperimentSpec = ExperimentSpec()) -> DataFrame:
    """Conversion per variant and device of the exposure session."""
    _, exp, out = pipeline.marts_from_raw(spark, root, spec)
    return ex.conversion_by_device(out, exp, read_table(spark, root, "web_sessions"))


def conversion_by_country(spark: SparkSession, root: str,
                          spec: ExperimentSpec = ExperimentSpec()) -> DataFrame:
    """Conversion per variant and user country."""
    return ex.conversion_by_country(pipeline.outcomes(spark, root, spec),
                                    read_table(spark, root, "shop_users"))


def conversion_summary_during_run(spark: SparkSession, root: str,
                                  experiment_name: str = DEFAULT_EXPERIMENT_NAME,
                                  spec: ExperimentSpec = ExperimentSpec()) -> DataFrame:
    """Conversion summary of users first exposed during the planned run."""
    return ex.conversion_summary_during_run(pipeline.outcomes(spark, root, spec),
                                            read_table(spark, root, "experiment_registry"),
                                            experiment_name)


def conversion_by_window_length(spark: SparkSession, root: str,
                                spec: ExperimentSpec = ExperimentSpec()) -> DataFrame:
    """Conversion per variant for outcome windows of 1 to 14 days."""
    clean, exposure = pipeline.exposed_events(spark, root, spec)
    return ex.conversion_by_window_length(clean, exposure, 14, spec)


def retention_curve_by_variant(spark: SparkSession, root: str,
                               spec: ExperimentSpec = ExperimentSpec()) -> DataFrame:
    """Day-k return rates after first exposure, k = 1..14, per variant."""
    clean, exposure = pipeline.exposed_events(spark, root, spec)
    return ex.retention_curve(clean, exposure, 14)


def category_revenue_by_variant(spark: SparkSession, root: str,
                                spec: ExperimentSpec = ExperimentSpec()) -> DataFrame:
    """In-window purchases, units and revenue per variant and product category."""
    clean, exposure = pipeline.exposed_events(spark, root, spec)
    return ex.category_revenue_by_variant(clean, exposure,
                                          read_table(spark, root, "catalog_products"), spec)


def sample_ratio_mismatch(spark: SparkSession, root: str,
                          experiment_name: str = DEFAULT_EXPERIMENT_NAME,
                          spec: ExperimentSpec = ExperimentSpec()) -> DataFrame:
    """Chi-square test of exposed users per arm against the planned traffic split."""
    # A user has one arm: it is attached once the users are distinct, so the rows of a heavy
    # user do not meet in the join.
    viewed = pipeline.clean_events(spark, root, spec).where(F.col("event_name") == spec.exposure_event)
    exposed = viewed.select("user_id").distinct()
    arms = pipeline.staged(spark, root, spec).assignments.select("user_id", "variant")
    return ex.sample_ratio_mismatch(exposed.join(arms, "user_id"), read_table(spark, root, "experiment_registry"),
                                    experiment_name)


def srm_by_device(spark: SparkSession, root: str, experiment_name: str = DEFAULT_EXPERIMENT_NAME,
                  spec: ExperimentSpec = ExperimentSpec()) -> DataFrame:
    """The sample-ratio test for each device of the exposure session."""
    return ex.srm_by_device(pipeline.exposure(spark, root, spec), read_table(spark, root, "web_sessions"),
                            read_table(spark, root, "experiment_registry"), experiment_name)


def readout_all_experiments(spark: SparkSession, root: str,
                            spec: ExperimentSpec = ExperimentSpec()) -> DataFrame:
    """Purchase readout of every registered experiment over its own run, eligibility event
    and arms, tested against its first variant."""
    registry = read_table(spark, root, "experiment_registry")
    clean = pipeline.clean_events(spark, root, spec, materialize=True, columns=("user_id", "event_ts", "event_name"))
    exposures = pipeline.snapshot(ex.experiment_exposures(clean, registry), "experiment_exposures")
    exposed = ex.experiment_arms(exposures, cast_assignments(read_table(spark, root, "experiment_assignments")),
                                 read_table(spark, root, "shop_users"), registry)
    return ex.readout_all_experiments(pipeline.snapshot(exposed, "exposed_users"), clean, registry, spec)


def assign_variants(spark: SparkSession, root: str,
                    experiment_name: str = DEFAULT_EXPERIMENT_NAME) -> DataFrame:
    """Hash every user into an arm of the named experiment."""
    return ex.assign_variants(read_table(spark, root, "shop_users"),
                              read_table(spark, root, "experiment_registry"), experiment_name)


def aa_test_random_split(spark: SparkSession, root: str,
                         spec: ExperimentSpec = ExperimentSpec()) -> DataFrame:
    """A/A check on exposed users split by hash into two stand-in arms."""
    return ex.aa_test(pipeline.outcomes(spark, root, spec))


def approx_revenue_quantiles(spark: SparkSession, root: str,
                             spec: ExperimentSpec = ExperimentSpec()) -> DataFrame:
    """Approximate revenue quantiles among purchasing users per variant."""
    return ex.approx_revenue_quantiles(pipeline.outcomes(spark, root, spec))


def approx_session_duration_quantiles(spark: SparkSession, root: str,
                                      spec: ExperimentSpec = ExperimentSpec()) -> DataFrame:
    """Approximate session duration quantiles per variant."""
    st = pipeline.staged(spark, root, spec)
    return ex.approx_session_duration_quantiles(st.sessions, st.assignments)
