"""Large inputs are worked on in parts of bounded size, however their files are laid out."""

from __future__ import annotations

from clicklab.operators.cleaning import RAW_EVENT_COLUMNS, deduplicate_event_log
from clicklab.operators.journeys import session_event_flow
from clicklab.sources import write_csv


def _first_exchange(df) -> str:
    """How the rows that leave the source are dealt: the innermost exchange of the plan."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return [line for line in plan.splitlines() if "Exchange" in line][-1]


def test_raw_log_is_dealt_evenly_before_it_is_sorted(spark):
    raw = spark.range(10).selectExpr(*(f"string(id % 3) AS {c}" for c in RAW_EVENT_COLUMNS)).coalesce(1)
    assert "REBALANCE" in _first_exchange(deduplicate_event_log(raw))
    assert deduplicate_event_log(raw).count() == 3


def test_events_are_dealt_anew_before_a_session_is_put_in_order(spark):
    clean = spark.createDataFrame([(1, 1, "a", "1", "x"), (1, 1, "b", "2", "x")],
                                  "user_id long, session_id long, event_name string, event_id string, variant string")
    flow = session_event_flow(clean.selectExpr("*", "timestamp_ntz'2025-01-01 00:00:00' AS event_ts"))
    assert "REBALANCE" in _first_exchange(flow)
    assert {(r.from_event, r.to_event) for r in flow.collect()} == {("(entry)", "a"), ("a", "b"), ("b", "(exit)")}


def test_csv_files_stay_small_enough_for_one_reader(spark, tmp_path):
    write_csv(spark.range(250).coalesce(1), f"{tmp_path}/csv", file_rows=100)
    rows = [len(f.read_text().splitlines()) - 1 for f in (tmp_path / "csv").glob("part-*")]
    assert sorted(rows) == [50, 100, 100]
