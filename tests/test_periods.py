"""The fact loaded by periods: equal to a full load, other periods untouched, keys kept when extracts grow."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from salesmart import jobs
from salesmart.functions import expressions as X
from salesmart.plans import periods as P
from salesmart.plans import warehouse as W
from salesmart.sources.tables import Sources
from tests.conftest import assert_same_rows

KEYS_AND_MEASURES = ["date_key", "product_key", "sales_associate_key", "order_qty", "gross_discount", "profit_margin"]


def _files(location: str) -> dict:
    folder = location.removeprefix("file:")
    return {name: os.stat(f"{folder}/{name}").st_mtime_ns for name in os.listdir(folder)}


def test_runs_by_period_equal_one_full_load(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    fact = jobs.backfill_fact_by_date_range(spark, data_dir)
    assert_same_rows(fact.select(*KEYS_AND_MEASURES).collect(), jobs.load_fact_sale(spark, data_dir).select(*KEYS_AND_MEASURES).collect(), "periods")
    before = fact.collect()
    assert len({r.sale_id for r in before}) == len(before)

    kept = {p.location: _files(p.location) for p in P.parts_of(spark)}
    again = P.load_period(spark, Sources.from_dir(spark, data_dir), dt.date(2020, 2, 1), dt.date(2020, 2, 29))
    assert again == 5
    after = {r.sale_id: r for r in P.published_fact(spark).collect()}
    february = {r.date_key for r in W.published(spark, "dim_date", P.DATABASE).where("year = 2020 and month = 2").collect()}
    assert all(after[r.sale_id] == r for r in before if r.date_key not in february)
    assert all((r.load_run == 5) == (r.date_key in february) for r in after.values()) and len(after) == len(before)
    assert kept == {location: _files(location) for location in kept}


def test_a_new_period_keeps_keys_and_brings_new_associates(spark, data_root):
    everything = Sources.from_dir(spark, f"{data_root}/sf0.001")
    first = everything.replace(sales_order_header=everything.sales_order_header.where(F.col("order_date") < X.ts_lit(dt.date(2022, 1, 1))))
    P.start_fact(spark, first, database="periods_growing")
    P.load_period(spark, first, dt.date(2019, 1, 1), dt.date(2021, 12, 31), "periods_growing")
    loaded = P.published_fact(spark, "periods_growing").collect()
    P.refresh_dimensions(spark, everything, database="periods_growing")
    P.load_period(spark, everything, dt.date(2022, 1, 1), dt.date(2024, 12, 31), "periods_growing")
    assert set(loaded) <= set(P.published_fact(spark, "periods_growing").collect())

    def named(fact, database):
        people = W.published(spark, "dim_sales_associate", database).select("sales_associate_key", "last_name", "first_name", "commission", "sales_year")
        return fact.join(people, "sales_associate_key").drop("sales_associate_key", "sale_id", "load_run").select(
            "last_name", "first_name", "commission", "sales_year", "date_key", "product_key", "order_qty", "gross_discount", "profit_margin").collect()

    full = jobs.load_fact_sale(spark, f"{data_root}/sf0.001")
    assert_same_rows(named(P.published_fact(spark, "periods_growing"), "periods_growing"), named(full, "salesmart"), "growing")


def test_dates_are_taken_from_earlier_parts():
    parts = [(1, "a", 1, 10, 5), (2, "b", 11, 20, 9)]
    assert P.without_keys(parts, 4, 12) == [(1, "a", 1, 3, 5), (2, "b", 13, 20, 9)]
    assert P.without_keys(parts, 3, 3) == [(1, "a", 1, 2, 5), (1, "a", 4, 10, 5), (2, "b", 11, 20, 9)]
    assert P.without_keys(parts, 1, 10) == [(2, "b", 11, 20, 9)]
