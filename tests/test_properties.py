"""Plan shape and behavioural properties of the jobs."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from clicklab.config import ExperimentSpec
from clicklab.operators import cleaning, marts, quality, staging
from clicklab.plans import marts as mart_jobs
from clicklab.plans import pipeline
from clicklab.sources import load_clean_events, read_csv, read_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_core_plans_use_no_python_udf_and_no_cartesian_product(spark, sf0001):
    _, exp, out = pipeline.marts_from_raw(spark, sf0001)
    for df in (pipeline.clean_events(spark, sf0001), exp, out, marts.conform_outcomes(out),
               staging.stage_sessions(read_table(spark, sf0001, "web_sessions"))):
        plan = _plan(df)
        for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct",
                    "BroadcastNestedLoopJoin"):
            assert bad not in plan, bad


def test_quality_scan_reads_only_the_columns_it_needs(spark, sf0001):
    df = quality.purchases_missing_fields(read_table(spark, sf0001, "event_log"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    schema = plan[plan.index("ReadSchema"):].split("\n")[0]
    assert "properties" not in schema and "received_ts" not in schema
    assert "PushedFilters: [IsNotNull(event_type), EqualTo(event_type,purchase)]" in plan


def test_marts_do_not_depend_on_input_partitioning(spark, sf0001):
    spec = ExperimentSpec()
    arms = staging.stage_assignments(read_table(spark, sf0001, "experiment_assignments"))
    sessions = staging.stage_sessions(read_table(spark, sf0001, "web_sessions"))

    def build(raw):
        clean = cleaning.clean_events(raw, arms, spec)
        exp = marts.user_exposure(clean, spec)
        return sorted(marts.user_outcomes(clean, sessions, exp, spec).collect(), key=repr)
    raw = read_table(spark, sf0001, "event_log")
    assert build(raw) == build(raw.repartition(7, "event_id"))


def test_deduplication_is_idempotent(spark, sf0001):
    raw = read_table(spark, sf0001, "event_log")
    once = cleaning.deduplicate_event_log(raw)
    twice = cleaning.deduplicate_event_log(once)
    assert sorted(once.collect(), key=repr) == sorted(twice.collect(), key=repr)
    assert once.select("event_id").distinct().count() == once.count()


def test_refresh_equals_a_full_build_and_a_second_refresh_changes_nothing(spark, sf0001):
    spec = ExperimentSpec()
    raw = read_table(spark, sf0001, "event_log")
    arms = staging.stage_assignments(read_table(spark, sf0001, "experiment_assignments"))
    sessions = staging.stage_sessions(read_table(spark, sf0001, "web_sessions"))
    cutoff = "2025-10-20 00:00:00"
    paths = mart_jobs.MartPaths(tempfile.mkdtemp(prefix="refresh-"))
    early = raw.where(F.col("received_ts") < F.lit(cutoff).cast("timestamp_ntz"))
    mart_jobs.build_marts_from_events(spark, early, arms, sessions, paths, spec)
    once = sorted(mart_jobs.refresh_marts(spark, raw, arms, sessions, paths, cutoff, spec)
                  .collect(), key=repr)
    full = sorted(pipeline.outcomes(spark, sf0001, spec).collect(), key=repr)
    assert once == full
    twice = sorted(mart_jobs.refresh_marts(spark, raw, arms, sessions, paths, cutoff, spec)
                   .collect(), key=repr)
    assert twice == full
    assert load_clean_events(spark, paths.clean).count() == pipeline.clean_events(spark, sf0001).count()


def test_jobs_refuse_to_replace_a_folder_that_is_not_a_table(spark):
    import os
    from clicklab.sources import write_parquet
    folder = tempfile.mkdtemp(prefix="not-a-table-")
    with open(os.path.join(folder, "notes.txt"), "w") as fh:
        fh.write("keep me")
    with pytest.raises(ValueError, match="refusing to replace"):
        write_parquet(spark.range(3), folder)
    assert os.path.exists(os.path.join(folder, "notes.txt"))
    table = tempfile.mkdtemp(prefix="table-") + "/t"
    write_parquet(spark.range(3), table)
    write_parquet(spark.range(5), table)
    assert spark.read.parquet(table).count() == 5


def test_salting_the_crawler_gives_the_same_outcomes(spark, sf001):
    clean, exposure = pipeline.exposed_events(spark, sf001)
    sessions = staging.stage_sessions(read_table(spark, sf001, "web_sessions"))
    heavy = (clean.groupBy("user_id").count().orderBy(F.desc("count")).first())
    assert heavy["count"] > 1000        # the crawler account
    plain = sorted(marts.user_outcomes(clean, sessions, exposure).collect(), key=repr)
    salted = sorted(marts.user_outcomes(clean, sessions, exposure, hot_key_rows=500).collect(),
                    key=repr)
    assert salted == plain


def test_salted_readouts_match_their_plain_results(spark, sf001):
    from clicklab.operators import experiments as ex
    clean, exposure = pipeline.exposed_events(spark, sf001)
    products = read_table(spark, sf001, "catalog_products")
    for build in (lambda h: ex.conversion_by_window_length(clean, exposure, hot_key_rows=h),
                  lambda h: ex.retention_curve(clean, exposure, hot_key_rows=h),
                  lambda h: ex.category_revenue_by_variant(clean, exposure, products,
                                                           hot_key_rows=h)):
        assert sorted(build(1 << 20).collect(), key=repr) == sorted(build(5).collect(), key=repr)
