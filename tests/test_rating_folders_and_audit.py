"""Folders of rating files and the audit of a load. The files are made up for the test."""

from __future__ import annotations

import datetime as dt

from salesmart import jobs
from salesmart.plans import warehouse as W


def test_audit_keeps_what_it_counts(spark, data_root):
    report = jobs.warehouse_load_audit(spark, f"{data_root}/sf0.001").collect()
    counted = {(r.table_name, r.outcome): r.row_count for r in report if r.outcome not in ("loaded", "repeated")}
    rejects = W.published(spark, "load_rejects", "salesmart_audit").groupBy("table_name", "outcome").count().collect()
    assert counted == {(r.table_name, r.outcome): r["count"] for r in rejects}
    for name in {r.table_name for r in report}:
        assert sum(r.row_count for r in report if r.table_name == name) == spark.read.parquet(f"{data_root}/sf0.001/{name}.parquet").count()
