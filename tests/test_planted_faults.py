"""Loads and reports on copies of the small data set with faults put in: the copies' new rows are made up for these tests."""

import os
from decimal import Decimal

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from salesmart import jobs
from salesmart.plans.facts import LookupConflict


def copy_with(data_root, folder, **changed):
    """The small data set with some tables replaced by a function of them."""
    source = f"{data_root}/sf0.001"
    for name in os.listdir(source):
        table = name.removesuffix(".parquet")
        if table in changed:
            pq.write_table(changed[table](pq.read_table(f"{source}/{name}")), f"{folder}/{name}")
        else:
            os.symlink(f"{source}/{name}", f"{folder}/{name}")
    return str(folder)


def test_overflow_is_counted_not_raised(spark, data_root, tmp_path):
    loaded = jobs.resolved_order_lines(spark, f"{data_root}/sf0.001").first().sales_order_detail_id

    def add_bulk_lines(lines):
        row = lines.filter(pc.equal(lines["sales_order_detail_id"], loaded)).slice(0, 1).to_pylist()[0]
        more = [row | {"sales_order_detail_id": 10**9 + k, "order_qty": 20_000} for k in range(2)]
        return pa.concat_tables([lines, pa.Table.from_pylist(more, lines.schema)])

    widths = jobs.check_type_widths(spark, copy_with(data_root, tmp_path, sales_order_detail=add_bulk_lines)).collect()
    assert {r.column_name: r.violations for r in widths if r.violations} == {"order_qty": 1}


def test_namesakes_stop_the_load_but_not_the_counts(spark, data_root, tmp_path):
    orders = pq.read_table(f"{data_root}/sf0.001/sales_order_header.parquet", columns=["sales_person_id", "order_date"]).to_pylist()
    people = {r["business_entity_id"] for r in pq.read_table(f"{data_root}/sf0.001/sales_person.parquet").to_pylist()} & {
        r["business_entity_id"] for r in pq.read_table(f"{data_root}/sf0.001/person.parquet").to_pylist()}
    in_2023 = sorted({r["sales_person_id"] for r in orders if r["order_date"].year == 2023} & people)
    one, two = in_2023[0], in_2023[-1]

    def same_name(table):
        names = {r["business_entity_id"]: r for r in table.to_pylist()}
        return pa.Table.from_pylist([r | ({"first_name": names[one]["first_name"], "last_name": names[one]["last_name"]} if r["business_entity_id"] == two else {}) for r in table.to_pylist()], table.schema)

    def other_commission(table):
        rates = {one: Decimal("0.0110"), two: Decimal("0.0190")}
        return pa.Table.from_pylist([r | {"commission_pct": rates.get(r["business_entity_id"], r["commission_pct"])} for r in table.to_pylist()], table.schema)

    data_dir = copy_with(data_root, tmp_path, person=same_name, sales_person=other_commission)
    for job in (jobs.resolved_order_lines, jobs.load_fact_sale):
        with pytest.raises(LookupConflict):
            job(spark, data_dir)
    lines = len(set(pq.read_table(f"{data_dir}/sales_order_detail.parquet")["sales_order_detail_id"].to_pylist()))
    report = jobs.fact_load_report(spark, data_dir)
    counted = next(c for c in report.columns if "lines" in c)
    assert sum(r[counted] for r in report.collect()) == lines


def test_analyses_of_sales_read_no_rating(spark, data_root):
    plan = jobs.sales_by_fiscal_quarter_and_style(spark, f"{data_root}/sf0.001")._jdf.queryExecution().toString()
    lines = [x for x in plan.split("== Physical Plan ==")[1].splitlines() if "Exchange hashpartitioning(sales_order_id" in x]
    assert "rating_csv_files" not in plan and len(lines) == 2  # one for the lines, one for the orders
