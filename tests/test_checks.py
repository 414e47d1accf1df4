"""Validation, reconciliation, view grain, rewrites and the approximate profile."""

import os

import pytest

from starledger import jobs


@pytest.fixture(scope="module")
def small(data_dir):
    return os.path.join(data_dir, "sf0.001")


def test_validation_report(spark, small):
    rows = {r["check_name"]: r for r in jobs.validation_report(spark, small).collect()}
    assert len(rows) == 39
    failing = {n for n, r in rows.items() if r["status"] != "PASS"}
    # repeated (order, member) pairs are kept as separate lines, so only that check may fail
    assert failing <= {"duplicate_FactSales_OrderID_ProductKey"}
    assert rows["orphan_CustomerKey"]["actual"] == "0"


def test_post_load_audit_passes(spark, small):
    audit = jobs.post_load_audit(spark, small).collect()
    assert len(audit) == 13 and all(r["status"] == "PASS" for r in audit)


def test_reconciliation(spark, small):
    report = {r["check_name"]: r for r in jobs.reconciliation_report(spark, small).collect()}
    for name in ["rows", "customers", "product_ids", "product_members", "locations", "orders",
                 "total_quantity", "rows_rebuilt"]:
        assert report[name]["status"] == "PASS", report[name]
    rows = jobs.reconcile_rows(spark, small)
    assert rows.filter("not passed").count() == 0
    assert rows.count() == int(report["rows"]["source_value"])


def test_view_grain(spark, small):
    grain = jobs.check_view_grain(spark, small).collect()
    assert len(grain) == 6 and all(r["passed"] for r in grain)


def test_rewrites_return_the_same_rows(spark, small):
    pairs = jobs.compare_results(spark, small).collect()
    assert len(pairs) == 4
    assert all(r["same_rows"] and r["same_fingerprint"] for r in pairs)


def test_approximate_profile(spark, small):
    exact = {r["column_name"]: r for r in jobs.profile_columns(spark, small).collect()}
    approx = {r["column_name"]: r for r in jobs.profile_columns_approx(spark, small).collect()}
    assert exact.keys() == approx.keys()
    for name, e in exact.items():
        a = approx[name]
        assert (a["rows"], a["missing"]) == (e["rows"], e["missing"])
        d = e["distinct_values"]
        if d <= 1000:
            assert a["distinct_values"] == d
        else:
            assert abs(a["distinct_values"] - d) <= 0.05 * d
    again = {r["column_name"]: r["distinct_values"] for r in jobs.profile_columns_approx(spark, small).collect()}
    assert again == {n: r["distinct_values"] for n, r in approx.items()}


def test_profile_report(spark, small):
    report = {r["finding"]: r for r in jobs.profile_report(spark, small).collect()}
    assert len(report) == 22
    assert report["negative_profit_rows"]["flags"] is False
    assert report["verdict"]["flags"] == any(r["flags"] for n, r in report.items() if n != "verdict")
    dup = jobs.profile_duplicates(spark, small).first()
    assert report["duplicate_rows"]["count"] == dup["duplicate_rows"]
