"""Baskets, product versions and demand forecasts on small made-up rows and against plain loops."""

from __future__ import annotations

import datetime as dt
import itertools
from collections import Counter

import pandas as pd
import pytest
from pyspark.sql import functions as F

from salesmart import jobs
from salesmart.functions import expressions as X
from salesmart.operators.storage import new_run_dir
from salesmart.plans import demand
from salesmart.plans.baskets import block_pairs
from salesmart.sources.tables import Sources


@pytest.mark.parametrize("size", [1, 2, 3, 64])
def test_large_baskets_give_every_pair_once(spark, size):
    baskets = [(list(range(7)), 2), ([1, 5], 1), ([4], 9), ([0, 2, 3, 6], 5)]
    pairs = block_pairs(spark.createDataFrame(baskets, "products array<bigint>, orders bigint"), size)
    found = Counter()
    for r in pairs.collect():
        for a in r.one:
            for b in r.two:
                if a < b:
                    found[a, b] += r.orders
    expected = Counter()
    for products, orders in baskets:
        for pair in itertools.combinations(products, 2):
            expected[pair] += orders
    assert found == expected


def test_version_sales_add_up_to_the_fact_with_unassigned_lines(spark, data_root):
    total = lambda df: df.agg(F.sum("order_qty"), F.sum("gross_discount")).first()
    data_dir = f"{data_root}/sf0.001"
    assert tuple(total(jobs.sales_by_product_version(spark, data_dir))) == tuple(total(jobs.load_fact_sale_with_unassigned(spark, data_dir)))


def _true_demand(data_dir: str) -> pd.DataFrame:
    read = lambda name: pd.read_parquet(f"{data_dir}/{name}.parquet")
    lines = read("sales_order_detail").drop_duplicates("sales_order_detail_id")[["sales_order_id", "product_id", "order_qty"]]
    orders = read("sales_order_header").drop_duplicates("sales_order_id")[["sales_order_id", "order_date"]]
    sold = lines[lines.product_id.isin(read("product").product_id)].merge(orders, on="sales_order_id")
    sold["month"] = pd.to_datetime(sold.order_date).dt.strftime("%Y-%m")
    return sold.pivot_table(index="product_id", columns="month", values="order_qty", aggfunc="sum", fill_value=0).astype(float)


@pytest.mark.parametrize("dataset", ["sf0.001", "sf0.01"])
def test_forecasts_beat_repeating_last_year(spark, data_root, dataset):
    truth = _true_demand(f"{data_root}/{dataset}")
    sold_before = truth[truth[[m for m in truth.columns if m < "2024-07"]].sum(axis=1) > 0]
    rows = jobs.forecast_product_demand(spark, f"{data_root}/{dataset}").toPandas()
    assert rows.forecast_qty.notna().all() and (rows.forecast_qty >= 0).all()
    rows["month"] = pd.to_datetime(rows.month).dt.strftime("%Y-%m")
    forecast = rows.pivot(index="product_id", columns="month", values="forecast_qty")
    assert list(forecast.index) == list(sold_before.index) and list(forecast.columns) == [f"2024-{m:02d}" for m in range(7, 13)]
    actual = sold_before[forecast.columns]
    naive = sold_before[[f"2023-{m:02d}" for m in range(7, 13)]].to_numpy()
    errors = ((forecast - actual) ** 2).sum(axis=1), ((naive - actual) ** 2).sum(axis=1)
    assert (errors[0] <= errors[1]).mean() >= 0.6
    assert actual.to_numpy().sum() / 2 <= forecast.to_numpy().sum() <= actual.to_numpy().sum() * 2


def test_later_orders_change_no_forecast(spark, data_root):
    start = jobs.FORECAST_START
    sources = Sources.from_dir(spark, f"{data_root}/sf0.001")
    past = sources.replace(sales_order_header=sources.sales_order_header.where(F.col("order_date") < X.ts_lit(start)))
    forecasts = [sorted(demand.forecast_demand(s, start, new_run_dir(spark, "test")).collect()) for s in (sources, past)]
    assert [r[:2] for r in forecasts[0]] == [r[:2] for r in forecasts[1]]
    assert [r[2] for r in forecasts[0]] == pytest.approx([r[2] for r in forecasts[1]])


def test_short_histories_and_no_history(spark, data_root):
    few = spark.createDataFrame([(1, 1, 6), (1, 3, 6), (2, 14, 5)], "product_id bigint, ago int, qty bigint")
    rows = {(r.product_id, r.step): (r.steady, r.own) for r in demand.outlook(few, 6).collect()}
    assert rows[1, 1] == (1.0, 0.0) and rows[2, 6] == (0.0, 0.0) and len(rows) == 12  # no whole year, so no season
    assert demand.outlook(few.limit(0), 6).count() == 0 and demand.share_of_own(few.limit(0), 6) == 0
