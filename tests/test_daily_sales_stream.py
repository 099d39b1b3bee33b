"""Running daily sales over made-up order lines that arrive in two deliveries."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from salesmart.operators.storage import new_run_dir
from salesmart.streaming import daily_sales


def test_each_delivery_writes_only_what_it_adds(spark, data_root):
    """The second delivery repeats a line of the first and has a late one; the state of seen lines survives the stop."""
    day, run = dt.datetime(2022, 5, 3, 14), new_run_dir(spark, "test")
    headers = spark.createDataFrame([(1, day), (2, day)], "sales_order_id bigint, order_date timestamp_ntz")
    columns = "sales_order_id bigint, sales_order_detail_id bigint, product_id bigint, order_qty smallint, line_total decimal(25,6)"
    deliveries = [[(1, 10, 7, 2, Decimal(5)), (9, 11, 7, 1, Decimal(1))], [(1, 10, 7, 2, Decimal(5)), (2, 12, 7, 3, Decimal(4))]]
    settings = {name: spark.conf.get(name, None) for name in daily_sales.STATE_CONF}
    for i, rows in enumerate(deliveries):
        spark.createDataFrame(rows, columns).write.parquet(f"{run}/landing/{i}")
        daily_sales.start_daily_product_sales(spark, f"{run}/landing", headers, f"{run}/out", f"{run}/checkpoint", files_per_batch=64).awaitTermination()
    assert {name: spark.conf.get(name, None) for name in daily_sales.STATE_CONF} == settings
    added = spark.read.parquet(f"{run}/out/additions").groupBy("batch").agg(F.sum("lines"), F.sum("order_qty")).orderBy("batch")
    assert [tuple(r) for r in added.collect()] == [(0, 1, 2), (1, 1, 3)]
    assert [tuple(r) for r in daily_sales.current_daily_product_sales(spark, f"{run}/out").collect()] == [(day.date(), 7, 2, 5, Decimal(9))]
