"""Late product extracts, totals by level, the fact stored for lookups and distinct customers."""

from __future__ import annotations

import datetime as dt
import itertools

import pandas as pd
from pyspark.sql import functions as F

from salesmart import jobs
from salesmart.operators.storage import new_run_dir
from salesmart.plans import customers, fact_layout, product_history
from salesmart.plans import warehouse as W
from salesmart.plans.facts import FACT_KEYS
from salesmart.sources.tables import Sources
from tests.conftest import assert_same_rows


def test_an_extract_is_applied_once_and_absent_products_stay(spark):
    database, schema = "history_once", "product_number string, name string, list_price decimal(19,4), standard_cost decimal(19,4), style string"
    product_history.start_history(spark, database)
    first = spark.sql("SELECT 'A' AS product_number, 'a' AS name, 3.0BD AS list_price, 1.0BD AS standard_cost, 'w' AS style")
    assert product_history.apply_extract(spark, first.union(first), dt.datetime(2020, 1, 1), database)
    assert product_history.apply_extract(spark, spark.createDataFrame([], schema), dt.datetime(2021, 1, 1), database)
    assert not product_history.apply_extract(spark, first.withColumn("name", F.lit("b")), dt.datetime(2020, 1, 1), database)
    [row] = product_history.stored_history(spark, database).collect()
    assert (row.product_name, row.effective_date, row.expiration_date, row.current_status) == ("a", dt.datetime(2020, 1, 1), dt.datetime(9999, 12, 31), "Current")


def test_every_level_adds_up_to_the_fact_and_reads_its_own_folder(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    sums = [F.sum(c).alias(c) for c in ("order_qty", "gross_discount", "profit_margin")]
    total = tuple(jobs.load_fact_sale_with_unassigned(spark, data_dir).agg(*sums).first())
    stored = jobs.sales_performance_by_level(spark, data_dir)
    by_level = stored.groupBy("date_level", "product_level", "associate_level").agg(*sums).collect()
    assert len(by_level) == 18 and {tuple(r)[3:] for r in by_level} == {total}
    one = stored.where("date_level = 'all' AND product_level = 'style' AND associate_level = 'all'")
    assert all("date_level=all/product_level=style/associate_level=all" in f for f in one.select(F.input_file_name()).distinct().toPandas().iloc[:, 0])


def test_lookups_read_part_of_the_fact_and_find_all_rows(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    stored = jobs.publish_fact_for_lookups(spark, data_dir)
    assert_same_rows(stored.drop("part").collect(), W.published(spark, "fact_sale").collect(), "stored fact")
    zones = W.published(spark, "zones", fact_layout.DATABASE).toPandas()
    assert len(zones) <= 64 and zones.fact_rows.sum() == stored.count()
    for key in FACT_KEYS:
        values = [r[0] for r in stored.select(key).distinct().collect()]
        cost = [zones.fact_rows[(zones[f"min_{key}"] <= v) & (v <= zones[f"max_{key}"])].sum() / zones.fact_rows.sum() for v in values]
        assert sum(cost) / len(cost) <= 0.5, key
        assert_same_rows(fact_layout.lookup(spark, key, values[0]).collect(), stored.where(F.col(key) == values[0]).collect(), key)


def test_a_fact_can_be_stored_in_one_part_or_without_rows(spark, data_root):
    fact = jobs.load_fact_sale(spark, f"{data_root}/sf0.001")
    for rows, parts in ((fact, 1), (fact, 3), (fact.limit(0), 64)):
        paths = fact_layout.store_for_lookups(rows, new_run_dir(spark, "test"), parts)
        stored = fact_layout.read_parts(spark, paths["fact_sale"])
        assert stored.count() == rows.count() and stored.select("part").distinct().count() <= parts


def _purchases(data_dir: str) -> pd.DataFrame:
    read = lambda name: pd.read_parquet(f"{data_dir}/{name}.parquet")
    lines = read("sales_order_detail")[["sales_order_id", "product_id"]].drop_duplicates()
    orders = read("sales_order_header")[["sales_order_id", "customer_id", "order_date"]].drop_duplicates("sales_order_id")
    return lines[lines.product_id.isin(read("product").product_id)].merge(orders, on="sales_order_id")


def test_distinct_customers_are_close_to_exact_counts(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    bought = _purchases(data_dir)
    truth = {}
    for end in pd.date_range("2019-12-01", "2024-12-01", freq="MS"):
        after, until = end - pd.DateOffset(months=11), end + pd.DateOffset(months=1)
        period = bought[(bought.order_date >= after) & (bought.order_date < until)]
        truth |= {(end.date(), int(p)): n for p, n in period.groupby("product_id").customer_id.nunique().items()}
        truth[end.date(), None] = period.customer_id.nunique()
    found = {(r.month, r.product_id): r.customers for r in jobs.active_customers_by_product(spark, data_dir).collect()}
    assert found.keys() == truth.keys()
    errors = [abs(found[k] - truth[k]) / truth[k] for k in truth]
    assert max(errors) <= 0.15 and sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def test_a_day_can_be_added_twice_and_any_period_asked(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    summaries = customers.daily_customers(Sources.from_dir(spark, data_dir))
    first, last = dt.date(2020, 2, 10), dt.date(2020, 5, 3)
    found = {r.product_id: r.customers for r in customers.customers_between(summaries.union(summaries), first, last).collect()}
    bought = _purchases(data_dir)
    period = bought[(bought.order_date >= "2020-02-10") & (bought.order_date < "2020-05-04")]
    assert found == {**period.groupby("product_id").customer_id.nunique().to_dict(), None: period.customer_id.nunique()}
