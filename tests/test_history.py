import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F

from fixtures import EDGE_ROWS, export, one_file, with_cell
from starledger import jobs
from starledger.plans.load import LoadError, publish_load
from starledger.sources.store import WarehouseStore, workspace_root

RUNS = "load_id long, started_at string, committed_at string"


@pytest.fixture
def store(spark):
    return WarehouseStore(spark, f"{workspace_root(spark)}/starledger-tests/{uuid.uuid4().hex}")


def runs(spark, rows):
    times = {c: F.col(c).cast("timestamp_ntz") for c in ("started_at", "committed_at")}
    return spark.createDataFrame(rows, RUNS).withColumns(times)


def test_create_load_and_create_afresh(spark, tmp_path):
    files, lines = export(spark, [one_file(EDGE_ROWS)])
    for name, df in (("export_files", files), ("order_lines", lines)):
        df.write.parquet(f"{tmp_path}/{name}.parquet")
    rows = {r["table_name"]: tuple(r)[2:] for r in jobs.create_warehouse(spark, str(tmp_path)).collect()}
    assert rows == {"dim_date": (0, 355, 0), "dim_customer": (0, 3, 0), "dim_product": (0, 6, 0),
                    "dim_location": (0, 4, 0), "fact_sales": (0, 7, 0)}


def test_conflicting_customer_fails_a_load_and_keeps_the_last_version(spark, store):
    store.create()
    rows = [EDGE_ROWS[0], with_cell(EDGE_ROWS[2], "customer_name", "Someone else")]
    with pytest.raises(LoadError, match="customer"):
        publish_load(spark, *export(spark, [one_file(rows)]), store, "conflict")
    assert store.open_latest().fact_sales.isEmpty()
