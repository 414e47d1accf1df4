"""KPI routines against plain loops over made-up lines, some of whose orders name several dates and customers."""

import datetime as dt
import random
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.errors import SparkRuntimeException

from starledger.plans import kpi_functions
from starledger.schema import TABLES
from starledger.warehouse import Warehouse

CATEGORIES, REGIONS = ["Paper", "Ink"], ["North", "South"]


def make_lines(n: int = 300) -> list[dict]:
    pick = random.Random(11)
    lines = []
    for i in range(n):
        order = pick.randrange(120)
        steady = random.Random(order)
        day, customer = steady.randrange(500), steady.randrange(1, 15)
        if order % 6 == 0:  # an order whose lines disagree
            day, customer = day + pick.randrange(60), pick.randrange(1, 15)
        lines.append({"order": f"O{order}", "date": dt.date(2020, 1, 1) + dt.timedelta(day), "customer": customer,
                      "category": pick.randrange(2), "region": pick.randrange(2), "quantity": pick.randrange(1, 5),
                      "sales": Decimal(pick.randrange(0, 99999)) / 100, "profit": Decimal(pick.randrange(-9999, 9999)) / 10000})
    return lines


@pytest.fixture(scope="module")
def lines():
    return make_lines()


@pytest.fixture(scope="module")
def wh(spark, lines):
    def key(d):
        return d.year * 10000 + d.month * 100 + d.day

    days = [dt.date(2020, 1, 1) + dt.timedelta(i) for i in range(600)]
    rows = {
        "dim_date": [(key(d), d, d.year, 1, d.month, "", d.day, "", False) for d in days],
        "dim_customer": [(k, f"C{k:02d}", "", "") for k in range(1, 15)],
        "dim_product": [(i, f"P{i}", "", c, "") for i, c in enumerate(CATEGORIES)],
        "dim_location": [(i, "", "", "", str(i), r) for i, r in enumerate(REGIONS)],
        "fact_sales": [(i, i, x["order"], key(x["date"]), key(x["date"]), x["customer"], x["category"], x["region"], "",
                        x["sales"], x["quantity"], Decimal(0), x["profit"]) for i, x in enumerate(lines)],
    }
    return Warehouse(**{n: spark.createDataFrame(rows[n], s) for n, s in TABLES.items()})


def rounded(a, b):
    return None if not b else (Decimal(a) / b).quantize(Decimal("0.01"), ROUND_HALF_UP)


def expected(lines, start, end, category, region, period=None) -> list[tuple]:
    """(period start, KPIs) by rolling up the kept lines of every order."""
    orders = {}
    for x in lines:
        if ((start is None or x["date"] >= start) and (end is None or x["date"] <= end)
                and category in (None, CATEGORIES[x["category"]]) and region in (None, REGIONS[x["region"]])):
            orders.setdefault(x["order"], []).append(x)
    groups = {}
    for kept in orders.values():
        first = min(x["date"] for x in kept)
        month = {"year": 1, "quarter": (first.month - 1) // 3 * 3 + 1, "month": first.month}.get(period)
        groups.setdefault(month and dt.date(first.year, month, 1), []).append(kept)
    found = []
    for begin, members in groups.items():
        every = [x for kept in members for x in kept]
        sales, profit = (sum(x[c] for x in every) for c in ("sales", "profit"))
        found.append((begin, sales, profit, rounded(100 * profit, sales), sum(x["quantity"] for x in every), len(members),
                      len({min(x["customer"] for x in kept) for kept in members}), rounded(sales, len(members)),
                      sum(x["profit"] < 0 for x in every)))
    return found


def requests() -> list[tuple]:
    pick = random.Random(5)

    def day():
        return pick.choice([None, dt.date(2019, 11, 1) + dt.timedelta(pick.randrange(800))])

    made = [(i, day(), day(), pick.choice(["year", " Quarter", "MONTH", "week", None]), pick.choice([None, "Toys", *CATEGORIES]),
             pick.choice([None, *REGIONS])) for i in range(70)]
    return [*made, (70, None, None, "month", None, None), (71, dt.date(2030, 1, 1), None, "year", None, None)]


def is_reversed(start, end) -> bool:
    return start is not None and end is not None and start > end


def test_routines_are_callable_from_sql(spark, wh, lines):
    for _ in range(2):
        kpi_functions.register_kpi_functions(wh)
    got = spark.sql("SELECT * FROM sp_calculate_kpis(DATE'2020-03-05', DATE'2020-11-20', 'Ink', region => 'South')").collect()
    assert [(None, *r) for r in got] == expected(lines, dt.date(2020, 3, 5), dt.date(2020, 11, 20), "Ink", "South")
    got = spark.sql("SELECT * FROM fn_kpi_by_period(NULL, DATE'2021-02-03', ' Quarter ', 'Paper')").collect()
    assert {tuple(r) for r in got} == set(expected(lines, None, dt.date(2021, 2, 3), "Paper", None, "quarter"))
    assert spark.sql("SELECT * FROM sp_calculate_kpis(NULL, NULL, 'Toys')").first()["total_sales"] == 0


@pytest.mark.parametrize("call, code", [
    ("sp_calculate_kpis(DATE'2021-01-02', DATE'2021-01-01')", "22007"),
    ("fn_kpi_by_period(DATE'2021-01-02', DATE'2021-01-01', 'month')", "22007"),
    ("fn_kpi_by_period(NULL, NULL, 'week')", "22023"),
    ("fn_kpi_by_period(NULL, NULL, NULL)", "22023"),
])
def test_wrong_calls_raise(spark, wh, call, code):
    kpi_functions.register_kpi_functions(wh)
    with pytest.raises(SparkRuntimeException, match=code):
        spark.sql(f"SELECT COUNT(*) FROM {call}").collect()
