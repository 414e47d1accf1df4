"""Every load rule must be seen to refuse a delivery or stop the load."""

import uuid

import pytest

from fixtures import EDGE_ROWS, export, one_file, with_cell
from starledger.operators.model import LoadError
from starledger.plans.load import publish_load
from starledger.schema import HEADER
from starledger.sources.store import WarehouseStore, workspace_root


def _store(spark):
    return WarehouseStore(spark, f"{workspace_root(spark)}/starledger-tests/{uuid.uuid4().hex}")


def _load(spark, deliveries):
    files, lines = export(spark, deliveries)
    return publish_load(spark, files, lines, _store(spark), fingerprint="faults")


def _reasons(result):
    return {r["file_name"]: r["reasons"] for r in result.acceptance.collect()}


def _new(row, row_id="100"):
    return with_cell(row, "row_id", row_id)


SWAPPED = HEADER[:2][::-1] + HEADER[2:]
PADDED = [" " + h + "\t" for h in HEADER]

# One faulty delivery per case, all loaded together beside the clean rows:
# (case, row, delivery options, expected reasons).
CASES = [
    ("sales_text", with_cell(EDGE_ROWS[0], "sales", "abc"), {}, ["bad_number"]),
    ("sales_nan", with_cell(EDGE_ROWS[0], "sales", "NaN"), {}, ["bad_number"]),
    ("sales_separator", with_cell(EDGE_ROWS[0], "sales", "1,234.50"), {}, ["bad_number"]),
    ("sales_inf", with_cell(EDGE_ROWS[0], "sales", "inf"), {}, ["bad_number"]),
    ("impossible_day", with_cell(EDGE_ROWS[0], "order_date", "2021-02-30"), {}, ["bad_date"]),
    ("day_first", with_cell(EDGE_ROWS[0], "order_date", "31/12/2021"), {}, ["bad_date"]),
    ("ship_text", with_cell(EDGE_ROWS[0], "ship_date", "TBD"), {}, ["bad_date"]),
    ("null_name", with_cell(EDGE_ROWS[0], "customer_name", None), {}, ["null_cell"]),
    ("zero_quantity", with_cell(EDGE_ROWS[0], "quantity", "0"), {}, ["quantity_not_positive"]),
    ("half_quantity", with_cell(EDGE_ROWS[0], "quantity", "0.5"), {}, ["quantity_not_positive"]),
    ("negative_quantity", with_cell(EDGE_ROWS[0], "quantity", "-1"), {}, ["quantity_not_positive"]),
    ("unreadable_quantity", with_cell(EDGE_ROWS[0], "quantity", "x"), {}, ["bad_number"]),
    ("negative_sales", with_cell(EDGE_ROWS[0], "sales", "-1"), {}, ["negative_sales"]),
    ("discount_high", with_cell(EDGE_ROWS[0], "discount", "1.1"), {}, ["discount_out_of_range"]),
    ("discount_low", with_cell(EDGE_ROWS[0], "discount", "-0.1"), {}, ["discount_out_of_range"]),
    ("ship_early", with_cell(EDGE_ROWS[0], "ship_date", "2020-01-01"), {}, ["ship_before_order"]),
    ("swapped_header", EDGE_ROWS[0], {"header": SWAPPED}, ["header"]),
    ("padded_header", EDGE_ROWS[0], {"header": PADDED}, []),
    ("declared_rows", EDGE_ROWS[0], {"declared_rows": 5}, ["row_count"]),
]


@pytest.fixture(scope="module")
def faulty(spark):
    deliveries = [one_file(EDGE_ROWS, file_id=1, name="good.xlsx")]
    for i, (case, row, opts, _) in enumerate(CASES):
        deliveries.append(one_file([_new(row, str(100 + i))], file_id=2 + i, name=f"{case}.xlsx", **opts))
    return _load(spark, deliveries)


@pytest.mark.parametrize("case,expected", [(c, e) for c, _, _, e in CASES])
def test_delivery_rules(faulty, case, expected):
    assert _reasons(faulty)[f"{case}.xlsx"] == expected


def test_quarantine_names_each_rule_once(faulty):
    rejected = faulty.rejected.collect()
    assert len({(r["file_id"], r["sheet_row"], r["rule"]) for r in rejected}) == len(rejected)
    assert {r["row_id"] for r in rejected} <= {str(100 + i) for i in range(len(CASES))}


def test_only_accepted_rows_load(faulty):
    assert faulty.warehouse.rows["fact_sales"] == len(EDGE_ROWS) + 1


def test_duplicate_row_ids_flag_every_copy(spark):
    good = one_file(EDGE_ROWS, file_id=1, name="good.xlsx")
    bad = one_file([_new(EDGE_ROWS[0]), _new(EDGE_ROWS[1])], file_id=2, name="bad.xlsx")
    result = _load(spark, [good, bad])
    assert _reasons(result)["bad.xlsx"] == ["duplicate_row_id"]
    assert result.rejected.filter("file_id = 2").count() == 2


def test_latest_delivery_wins(spark):
    first = one_file([with_cell(EDGE_ROWS[0], "sales", "abc")], file_id=1, when="2024-01-01 00:00:00")
    resend = one_file(EDGE_ROWS, file_id=2, when="2024-02-01 00:00:00")
    result = _load(spark, [first, resend])
    acc = result.acceptance.collect()
    assert len(acc) == 1 and acc[0]["file_id"] == 2 and acc[0]["deliveries"] == 2 and acc[0]["accepted"]
    # a later refused delivery hides an earlier clean one
    result = _load(spark, [one_file(EDGE_ROWS, file_id=1, when="2024-01-01 00:00:00"),
                           one_file([with_cell(EDGE_ROWS[0], "sales", "abc")], file_id=2,
                                    when="2024-02-01 00:00:00")])
    assert result.warehouse.rows["fact_sales"] == 0


def test_conflicts_stop_the_load(spark):
    two_names = with_cell(_new(EDGE_ROWS[0]), "customer_name", "Other")
    with pytest.raises(LoadError, match="customer"):
        _load(spark, [one_file(EDGE_ROWS + [two_names])])
    two_categories = with_cell(_new(EDGE_ROWS[0]), "category", "Office")
    with pytest.raises(LoadError, match="product member"):
        _load(spark, [one_file(EDGE_ROWS + [two_categories])])
    with pytest.raises(LoadError, match="row id"):
        _load(spark, [one_file(EDGE_ROWS, file_id=1, name="a.xlsx"),
                      one_file(EDGE_ROWS[:1], file_id=2, name="b.xlsx")])


def test_repeated_copies_count_once(spark):
    files, lines = export(spark, [one_file(EDGE_ROWS)])
    result = publish_load(spark, files, lines.unionByName(lines), _store(spark), fingerprint="copies")
    assert result.warehouse.rows["fact_sales"] == len(EDGE_ROWS)
    assert all(r["accepted"] for r in result.acceptance.collect())


def test_failed_load_keeps_previous_version(spark):
    store = _store(spark)
    files, lines = export(spark, [one_file(EDGE_ROWS)])
    first = publish_load(spark, files, lines, store, fingerprint="v1")
    bad_files, bad_lines = export(spark, [one_file(EDGE_ROWS + [with_cell(_new(EDGE_ROWS[0]),
                                                                           "segment", "Corporate")])])
    with pytest.raises(LoadError):
        publish_load(spark, bad_files, bad_lines, store, fingerprint="v2")
    head = store.latest()
    assert head["version"] == first.version
    again = store.open_latest()
    assert again.fact_sales.count() == 7
    # a rerun publishes a new version with identical tables
    second = publish_load(spark, files, lines, store, fingerprint="v1")
    assert second.version != first.version
    for name in ["dim_customer", "dim_product", "dim_location", "dim_date", "fact_sales"]:
        a, b = first.warehouse.table(name), second.warehouse.table(name)
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
