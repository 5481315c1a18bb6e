"""Publishing and the scheduled refresh write what the models compute."""

import os
import tempfile

from bridgescope.plans import jobs, pipeline, warehouse
from bridgescope.plans.models import Models
from bridgescope.plans.stored_tables import read_stored_table
from bridgescope.sources.tables import read_table
from compare import _norm


def _rows(df):
    return sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=repr)


def test_publish_models_writes_the_marts(spark, sf_dir):
    target = tempfile.mkdtemp(prefix="marts-", dir="/tmp")
    m = Models.from_folder(spark, sf_dir)
    summary = {r.model: r for r in warehouse.publish_models(m.views(), m.marts(), target).collect()}
    assert {k for k, r in summary.items() if r.materialized == "view"} == set(m.views())
    for name, df in m.marts().items():
        written = spark.read.parquet(os.path.join(target, name))
        assert summary[name].row_count == written.count()
        assert _rows(written) == _rows(df)
    assert spark.catalog.tableExists("user_cohorts")


def test_refresh_from_pages_appends_and_rebuilds(spark, sf_dir):
    folder = tempfile.mkdtemp(prefix="wh-", dir="/tmp")
    for name in ("bridge_deposits", "l2_transactions"):
        read_table(spark, sf_dir, name).write.parquet(os.path.join(folder, name))
    pages = read_table(spark, sf_dir, "explorer_pages")
    address, topic0 = jobs.BRIDGE_CONTRACT, jobs.DEPOSIT_EVENT
    marts_dir = os.path.join(folder, "marts")
    out = {r.name: r for r in pipeline.refresh_from_pages(spark, pages, folder, marts_dir,
                                                          address, topic0).collect()}
    deposits = read_stored_table(spark, os.path.join(folder, "bridge_deposits"))
    txs = read_stored_table(spark, os.path.join(folder, "l2_transactions"))
    for name in ("bridge_deposits", "l2_transactions"):
        assert out[name].rows_added > 0
        assert out[name].row_count == read_table(spark, sf_dir, name).count() + out[name].rows_added
    assert out["bridge_deposits"].row_count == deposits.count()
    assert out["l2_transactions"].row_count == txs.count()
    m = Models(deposits, txs)
    assert _rows(spark.read.parquet(os.path.join(marts_dir, "cohort_retention"))) == \
        _rows(m.cohort_retention())
    assert out["user_dimension"].row_count == m.user_dimension.count()
