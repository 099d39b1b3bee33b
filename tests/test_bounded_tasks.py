"""Order lines are dealt out to more tasks as they grow, and each counts once, on small made-up rows."""

from __future__ import annotations

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from salesmart import jobs
from salesmart.operators import quality, tasks
from salesmart.operators.storage import new_run_dir
from salesmart.plans import dimensions, facts, levels
from salesmart.sources.tables import Sources


@pytest.fixture
def orders(spark, data_root):
    """1,000 made-up orders of four lines each; every tenth order and every fifth line is delivered twice."""
    day = F.lit(dt.datetime(2022, 5, 3)).cast("timestamp_ntz")
    lines = spark.range(4000).select(
        F.floor(F.col("id") / 4).alias("sales_order_id"), F.col("id").alias("sales_order_detail_id"), (F.col("id") % 7).alias("product_id"))
    headers = spark.range(1000).select(F.col("id").alias("sales_order_id"), day.alias("order_date"))
    return Sources.from_dir(spark, f"{data_root}/sf0.001").replace(
        sales_order_detail=lines.unionByName(lines.where("sales_order_detail_id % 5 = 0")),
        sales_order_header=headers.unionByName(headers.where("sales_order_id % 10 = 0")),
    )


def test_no_task_sorts_many_lines(orders, monkeypatch):
    monkeypatch.setattr(facts, "LINES_PER_TASK", 100)
    rows = facts.distinct_by_order(orders, "sales_order_detail", ["product_id"], facts.tasks_for_lines(orders)).withColumn("task", F.spark_partition_id())
    assert rows.count() == rows.select("sales_order_detail_id").distinct().count() == 4000
    assert rows.groupBy("task").count().agg(F.max("count")).first()[0] < 400


def test_no_task_joins_many_lines_with_orders(orders, monkeypatch):
    monkeypatch.setattr(facts, "LINES_PER_TASK", 100)
    found = facts.dated_lines(orders, ["product_id"]).withColumn("task", F.spark_partition_id())
    assert found.count() == found.select("sales_order_detail_id").distinct().count() == 4000
    assert found.groupBy("task").count().agg(F.max("count")).first()[0] < 400


def test_lines_are_summed_per_product_version_not_per_day(spark, data_root):
    plan = jobs.sales_by_product_version(spark, f"{data_root}/sf0.001")._jdf.queryExecution().optimizedPlan().toString()
    groups = [line.split("Aggregate [")[1].split("]")[0] for line in plan.splitlines() if "Aggregate [" in line]
    assert any("place" in g for g in groups) and not any("order_date" in g for g in groups)


def partitions_of_groups(rows):
    """Numbers of partitions that the shuffles of the plan of ``rows`` deal out to."""
    plan = rows._jdf.queryExecution().executedPlan().toString()
    return [int(n) for n in re.findall(r"hashpartitioning\(.*?, (\d+)\)", plan)]


def test_no_task_sums_many_fact_rows(spark):
    lines = spark.range(4000).select(
        *[F.col("id").cast("int").alias(c) for c in facts.FACT_KEYS], F.lit(1).alias("order_qty"),
        F.lit(2).cast("decimal(19,4)").alias("gross_discount"), F.lit(3).cast("decimal(25,6)").alias("line_profit"))
    found = facts.fact_rollup(lines.unionByName(lines), 40).withColumn("task", F.spark_partition_id())
    assert found.count() == 4000 and {r[0] for r in found.select("order_qty").distinct().collect()} == {2}
    assert found.groupBy("task").count().agg(F.max("count")).first()[0] < 400


def test_no_task_counts_many_keys(spark, monkeypatch):
    monkeypatch.setattr(tasks, "ROWS_PER_TASK", 100)
    rows = spark.range(3990).unionByName(spark.range(10))
    assert quality.check_primary_key(rows, "t", ["id"]).first().duplicate_keys == 10
    assert partitions_of_groups(quality.check_primary_key(rows, "t", ["id"])) == [40]


def test_no_task_drops_copies_of_many_orders(orders, monkeypatch):
    monkeypatch.setattr(tasks, "ROWS_PER_TASK", 100)
    known = orders.replace(sales_order_header=orders.sales_order_header.withColumns(
        {"sales_person_id": F.lit(None).cast("bigint"), "sub_total": F.lit(1).cast("decimal(19,4)")}))
    assert 11 in partitions_of_groups(dimensions.associate_year_totals(known))


def test_levels_summed_in_many_tasks_add_up(spark, data_root, monkeypatch):
    monkeypatch.setattr(tasks, "ROWS_PER_TASK", 50)
    dealt = []
    monkeypatch.setattr(levels, "dealt_out", lambda df, *columns: dealt.append(tasks.dealt_out(df, *columns)) or dealt[-1])
    stored = jobs.sales_performance_by_level(spark, f"{data_root}/sf0.001")
    assert len(dealt) == 17 and max(d.groupBy(F.spark_partition_id()).count().count() for d in dealt) > 8
    found = stored.groupBy(*levels.LEVELS).agg(*[F.sum(c).alias(c) for c in ("order_qty", "gross_discount", "profit_margin")]).collect()
    assert len(found) == 18 and len({tuple(r)[3:] for r in found}) == 1
    assert stored.count() == stored.select(*levels.LEVELS, *levels.FINEST).distinct().count()


def test_levels_without_sales_are_empty(spark, data_root):
    """Each level has its folder, with the columns of the others, even if nothing was sold."""
    build = jobs._dims(spark, f"{data_root}/sf0.001", ratings=False)[1]
    fact = spark.createDataFrame([], "order_qty smallint, gross_discount decimal(19,4), profit_margin decimal(19,4), date_key int, product_key int, sales_associate_key int")
    levels.store_totals(fact, build["dim_date"], build["dim_product"], build["dim_sales_associate"], path := new_run_dir(spark, "test"), 3)
    stored = spark.read.parquet(path)
    assert stored.count() == 0 and {*levels.FINEST} < {*stored.columns}
