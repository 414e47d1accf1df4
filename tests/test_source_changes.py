"""A session must see what changes in its source, and only what a load reads."""

import uuid

import pytest

from fixtures import EDGE_ROWS, export, one_file, with_cell
from starledger import jobs
from starledger.operators.model import LoadError
from starledger.plans.load import publish_load, published
from starledger.sources.fingerprints import source_fingerprints
from starledger.sources.store import WarehouseStore, workspace_root


def write_source(spark, folder, deliveries):
    for name, df in zip(("export_files", "order_lines"), export(spark, deliveries)):
        df.coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")


@pytest.fixture
def folder(spark):
    return f"{workspace_root(spark)}/starledger-tests/source-{uuid.uuid4().hex}"


def test_new_deliveries_appear_and_other_tables_do_not_count(spark, folder):
    first = one_file(EDGE_ROWS[:3])
    write_source(spark, folder, [first])
    before = published(spark, folder)
    assert before.warehouse.fact_sales.count() == 3
    spark.range(3).write.parquet(f"{folder}/kpi_requests.parquet")
    assert published(spark, folder) is before
    assert jobs.require_reconciled(spark, folder).filter("status = 'PASS'").count() > 0
    write_source(spark, folder, [first, one_file([EDGE_ROWS[4]], 2, "exports/b.xlsx")])
    assert published(spark, folder).warehouse.fact_sales.count() == 4


def test_a_source_that_changes_stops_the_load(spark, folder):
    write_source(spark, folder, [one_file(EDGE_ROWS[:3])])
    digests = source_fingerprints(spark, folder).filter("kind = 'file'").collect()
    assert len(digests) == 2 and all(len(r.fingerprint.rpartition("|")[2]) == 64 for r in digests)
    store = WarehouseStore(spark, f"{folder}-store")
    calls = []

    def manifest():
        if calls:
            write_source(spark, folder, [one_file([with_cell(EDGE_ROWS[0], "sales", "1")])])
        calls.append(1)
        return source_fingerprints(spark, folder)

    files, lines = export(spark, [one_file(EDGE_ROWS[:3])])
    with pytest.raises(LoadError):
        publish_load(spark, files, lines, store, "changing", manifest=manifest)
    assert store.latest() is None
