"""Marts, cleaning and quality checks on the hand-worked golden shop."""

from __future__ import annotations

from pyspark.sql import functions as F

from clicklab.config import ExperimentSpec
from clicklab.operators import cleaning, marts, quality, staging
from tests import golden


def _marts(spark):
    arms = staging.stage_assignments(golden.assignments(spark))
    clean = cleaning.clean_events(golden.events(spark), arms)
    sess = staging.stage_sessions(golden.sessions(spark))
    exp = marts.user_exposure(clean)
    return arms, clean, exp, marts.user_outcomes(clean, sess, exp)


def test_staging_keeps_one_trimmed_arm_per_user(spark):
    arms = {r.user_id: r.variant for r in
            staging.stage_assignments(golden.assignments(spark)).collect()}
    assert arms == {1: "control", 2: "treatment", 3: "treatment", 5: "control"}


def test_cleaning_drops_unreadable_rows_and_quarantines_them(spark):
    _, clean, _, _ = _marts(spark)
    assert clean.count() == 14
    names = {r.event_id: r.event_name for r in clean.collect()}
    assert names["3"] == "view_product" and names["4"] == "add_to_cart"
    assert names["5"] == "begin_checkout" and names["6"] == "purchase"
    assert names["14"] == "pdp_view"
    q = {r.event_id: r.reason for r in cleaning.quarantine_events(golden.events(spark)).collect()}
    assert q == {"15": "missing_event_ts", "16": "missing_user_id", "17": "missing_session_id"}


def test_marts_match_hand_worked_values(spark):
    _, _, exp, out = _marts(spark)
    got = {r.user_id: r for r in out.collect()}
    sessions = {r.user_id: r.exposure_session_id for r in exp.collect()}
    assert set(got) == set(golden.EXPECTED_MARTS)
    for uid, want in golden.EXPECTED_MARTS.items():
        r = got[uid]
        row = (r.variant, r.exposure_ts, sessions[uid], r.add_to_cart, r.begin_checkout,
               r.purchased, r.revenue, r.events_in_window, r.events_in_exposure_session,
               r.bounce, r.avg_session_duration_seconds, r.retained_7d)
        assert row == want, (uid, row, want)
        assert r.experiment_id == (None if uid == 4 else "pdp_redesign_experiment")


def test_conform_turns_null_duration_into_zero(spark):
    *_, out = _marts(spark)
    conformed = {r.user_id: r.avg_session_duration_seconds
                 for r in marts.conform_outcomes(out).collect()}
    assert conformed[3] == 0.0 and conformed[4] == 0.0


def test_salted_join_gives_identical_marts(spark):
    arms = staging.stage_assignments(golden.assignments(spark))
    clean = cleaning.clean_events(golden.events(spark), arms)
    sess = staging.stage_sessions(golden.sessions(spark))
    exp = marts.user_exposure(clean)
    plain = sorted(marts.user_outcomes(clean, sess, exp).collect(), key=repr)
    salted = sorted(marts.user_outcomes(clean, sess, exp, hot_key_rows=2).collect(), key=repr)
    assert plain == salted


def test_quality_checks_flag_the_planted_rows(spark):
    ev, us, ss, pr = (golden.events(spark), golden.users(spark), golden.sessions(spark),
                      golden.products(spark))

    def ids(df):
        return sorted(int(r.event_id) for r in df.select("event_id").collect())
    assert ids(quality.orphan_event_users(ev, us)) == [16]
    assert ids(quality.orphan_event_sessions(ev, ss)) == [17]
    assert ids(quality.orphan_event_products(ev, pr)) == [13]
    assert ids(quality.events_outside_session(ev, ss)) == [12]
    assert ids(quality.purchases_missing_fields(ev)) == [12]
    assert ids(quality.non_purchases_with_fields(ev)) == [6, 13]
    counts = {r.check: r.n for r in quality.validate_raw(us, pr, ss, ev).collect()}
    assert counts == {"users_rows": 5, "products_rows": 2, "sessions_rows": 8,
                      "events_rows": 17, "orphan_users": 1, "orphan_sessions": 1,
                      "orphan_products": 1, "outside_session": 1,
                      "purchases_missing_fields": 1, "non_purchases_with_fields": 2}


def test_exposure_event_is_a_parameter(spark):
    arms = staging.stage_assignments(golden.assignments(spark))
    clean = cleaning.clean_events(golden.events(spark), arms)
    exp = marts.user_exposure(clean, ExperimentSpec(exposure_event="pdp_view"))
    assert [r.user_id for r in exp.collect()] == [5]
    assert clean.where(F.col("event_name") == "").count() == 0
