"""Removal of old warehouse versions, and figures at every depth, on made-up lines."""

import os
import uuid

import pytest
from pyspark.errors import AnalysisException

from fixtures import EDGE_ROWS, export, one_file
from starledger import jobs
from starledger.plans import load as loads
from starledger.plans.load import STAGED, publish_load
from starledger.sources.store import WarehouseStore, workspace_root


@pytest.fixture
def store(spark):
    return WarehouseStore(spark, f"{workspace_root(spark)}/starledger-tests/{uuid.uuid4().hex}")


def test_only_the_newest_versions_and_their_tables_stay(spark, store):
    other_run = WarehouseStore(spark, store.root)
    other_run.create()
    first = store.create() and store.latest()["version"]
    load = publish_load(spark, *export(spark, [one_file(EDGE_ROWS)]), store, "test")
    stopped = store.new_version()  # a load that wrote a table and never committed
    store.write(stopped, STAGED, spark.range(3))
    store.create()
    folder = store.root.removeprefix("file:")
    assert store.remove_old_versions(2, (STAGED,)) == [first]
    left = set(os.listdir(f"{folder}/versions"))
    assert len(left) == 3 and load.version in left and not {first, stopped} & left  # the other run's version stays
    assert store.open(load.version).fact_sales.count() == len(EDGE_ROWS)
    assert not os.path.exists(f"{folder}/versions/{load.version}/{STAGED}")
    assert store.remove_old_versions(2, (STAGED,)) == [] and set(os.listdir(f"{folder}/versions")) == left
    with pytest.raises(AnalysisException):
        store.open(first).fact_sales.count()
    with pytest.raises(ValueError):
        store.remove_old_versions(0)


def test_three_loads_leave_two_versions(spark, data_dir):
    rows = [tuple(r) for r in jobs.remove_old_versions(spark, f"{data_dir}/sf0.001").collect()]
    assert [(version, kept) for version, _, kept, _ in rows] == [(1, False), (2, True), (3, True)]
    assert [r[3] for r in rows] == [None, rows[1][1], rows[2][1]] and rows[2][1] > 0


def test_three_loads_clean_their_rows_once(spark, tmp_path, monkeypatch):
    files, lines = export(spark, [one_file(EDGE_ROWS)])
    files.write.parquet(f"{tmp_path}/export_files.parquet")
    lines.write.parquet(f"{tmp_path}/order_lines.parquet")
    cleanings, clean = [], loads.stage_rows
    monkeypatch.setattr(loads, "stage_rows", lambda rows: cleanings.append(1) or clean(rows))
    rows = jobs.remove_old_versions(spark, str(tmp_path), keep=1, cutoffs=(None, None)).collect()
    assert [tuple(r) for r in rows] == [(1, 7, False, None), (2, 7, True, 7)] and len(cleanings) == 1
