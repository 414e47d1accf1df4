"""Merging later deliveries gives the full load's fact, and a restart resumes."""

import os
import uuid

import pytest
from pyspark.sql import functions as F

import oracle
from fixtures import EDGE_ROWS, export, one_file, with_cell
from starledger import jobs
from starledger.operators.quality import WARNING_RULES, constraint_violations
from starledger.plans import incremental, star_schema_sql
from starledger.plans.incremental import MergeState, merge, merged_fact, merged_warehouse
from starledger.plans.load import LoadError
from starledger.sources.store import workspace_root


@pytest.fixture
def root(spark):
    return f"{workspace_root(spark)}/starledger-tests/merge-{uuid.uuid4().hex}"


def same(a, b) -> bool:
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def assert_full_load(merged, folder):
    problem = oracle.diff(merged, oracle.duck(folder), star_schema_sql.MERGE_NEW_DELIVERIES)
    assert problem is None, problem


def test_merge_equals_full_load(spark, data_dir, root):
    folder = os.path.join(data_dir, "sf0.001")
    merged = incremental.merge_new_deliveries(spark, folder, root, cutoff="2022-01-01 00:00:00")
    assert_full_load(merged, folder)
    merges = MergeState(spark, root).head()["merge"]
    assert merges >= 1
    # running again finds nothing new and changes nothing
    again = incremental.merge_new_deliveries(spark, folder, root, cutoff="2022-01-01 00:00:00")
    assert MergeState(spark, root).head()["merge"] == merges and same(again, merged)
    violations = constraint_violations(merged_warehouse(MergeState(spark, root))).filter("violations > 0")
    assert {r["rule"] for r in violations.collect()} <= WARNING_RULES


def test_registered_job_resumes_after_a_stop(spark, data_dir, monkeypatch):
    folder, cutoff = os.path.join(data_dir, "sf0.001"), "2021-06-30 12:00:00"
    commit = MergeState.commit

    def stop(state, number, *rest):
        if number == 1:
            raise KeyboardInterrupt  # everything is written but the commit record
        commit(state, number, *rest)

    with monkeypatch.context() as patch:
        patch.setattr(MergeState, "commit", stop)
        with pytest.raises(KeyboardInterrupt):
            jobs.merge_new_deliveries(spark, folder, cutoff)
    assert_full_load(jobs.merge_new_deliveries(spark, folder, cutoff), folder)


def test_merge_from_nothing_in_another_time_zone(spark, data_dir, root):
    folder = os.path.join(data_dir, "sf0.001")
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        assert_full_load(incremental.merge_new_deliveries(spark, folder, root, cutoff="1900-01-01 00:00:00"), folder)
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_members_keep_their_keys_and_leave_with_their_last_line(spark, root):
    # Made-up deliveries: b brings the customers C2 and C3, then comes again without C2, then refused.
    c1, c2, c3 = EDGE_ROWS[0], EDGE_ROWS[3], EDGE_ROWS[4]
    deliveries = [one_file([c1], 1, "a", "2020-01-01 00:00:00"), one_file([c2, c3], 2, "b", "2020-01-02 00:00:00"),
                  one_file([c3], 3, "b", "2020-01-03 00:00:00"), one_file([c2], 4, "c", "2020-01-04 00:00:00"),
                  one_file([c3], 5, "b", "2020-01-05 00:00:00", declared_rows=9)]
    state, seen = MergeState(spark, root), []
    for n in range(1, 6):
        assert merge(state, *export(spark, deliveries[:n])) and not merge(state, *export(spark, deliveries[:n]))
        wh = merged_warehouse(state)
        seen.append({r["customer_id"]: r["customer_key"] for r in wh.dim_customer.collect()})
        used = wh.fact_sales.join(wh.dim_customer, "customer_key").select("customer_id").collect()
        assert sorted(r[0] for r in used) == sorted(seen[-1])
    assert seen == [{"C1": 1}, {"C1": 1, "C2": 2, "C3": 3}, {"C1": 1, "C3": 3}, {"C1": 1, "C3": 3, "C2": 4}, {"C1": 1, "C2": 4}]


@pytest.mark.parametrize("column, value, problem", [("customer_name", "Someone else", "dim_customer"), ("row_id", "1", "row id")])
def test_conflicts_stop_a_merge(spark, root, column, value, problem):
    first, second = EDGE_ROWS[0], with_cell(EDGE_ROWS[2], column, value)
    deliveries = [one_file([first], 1, "a", "2020-01-01 00:00:00"), one_file([second], 2, "b", "2020-01-02 00:00:00")]
    state = MergeState(spark, root)
    merge(state, *export(spark, deliveries[:1]))
    with pytest.raises(LoadError, match=problem):
        merge(state, *export(spark, deliveries))
    assert merged_fact(state).select(F.col("source_row_id")).collect() == [(1,)]
