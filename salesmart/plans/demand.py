"""Forecast of the monthly quantity sold per product.

A product's forecast mixes two views of the coming months:

* *steady*: its monthly average over the last year, times the season of all products together. One product's months are
  too noisy to show a season; the totals of all products are not.
* *own*: what it sold in the same month a year ago.

How much of its own last year to trust is measured on the past: the months just before the forecast are forecast from
the history before them, and the share with the least squared error, relative to each product's level, is used.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions import expressions as X
from salesmart.operators.lookup import lookup_join
from salesmart.operators.storage import materialize
from salesmart.plans.facts import dated_lines
from salesmart.sources.tables import Sources


def monthly_demand(sources: Sources, start: dt.date) -> DataFrame:
    """``qty`` sold per product and month before ``start``; ``ago`` is 1 for the last month. Months without sales have no row."""
    past = sources.replace(sales_order_header=sources.sales_order_header.where(F.col("order_date") < X.ts_lit(start)))
    lines = lookup_join(dated_lines(past, ["product_id", "order_qty"]), sources.product.select("product_id").distinct(), "product_id", "left_semi")
    ago = start.year * 12 + start.month - F.year("order_date") * 12 - F.month("order_date")
    return lines.groupBy("product_id", ago.cast("int").alias("ago")).agg(F.sum("order_qty").alias("qty"))


def season(demand: DataFrame) -> DataFrame:
    """``factor`` of the months ``ago`` 1 to 12: sales of all products over the month's average, as a mean over whole years."""
    totals = demand.groupBy("ago").agg(F.sum("qty").alias("qty")).withColumn("year", F.floor((F.col("ago") - 1) / 12))
    years = totals.groupBy("year").agg((F.sum("qty") / 12).alias("average"), F.count("*").alias("months")).where("months = 12")
    return totals.join(years, "year").groupBy((F.pmod(F.col("ago") - 1, F.lit(12)) + 1).alias("ago")).agg(F.avg(F.col("qty") / F.col("average")).alias("factor"))


def outlook(demand: DataFrame, months: int) -> DataFrame:
    """``level``, ``steady`` and ``own`` of every product for each ``step`` of the next ``months`` (12 at most)."""
    recent = F.col("ago") <= 12
    products = demand.groupBy("product_id").agg(
        F.coalesce(F.sum(F.when(recent, F.col("qty"))) / 12, F.lit(0.0)).alias("level"),
        F.map_from_entries(F.collect_list(F.when(recent, F.struct("ago", "qty")))).alias("last_year"),
    )
    steps = products.select("*", F.explode(F.sequence(F.lit(1), F.lit(months))).alias("step")).withColumn("ago", 13 - F.col("step"))
    return lookup_join(steps, season(demand), "ago", "left").select(
        "product_id", "step", "level", (F.col("level") * F.coalesce("factor", F.lit(1.0))).alias("steady"),
        F.coalesce(F.try_element_at("last_year", F.col("ago")), F.lit(0)).cast("double").alias("own"),
    )


def share_of_own(demand: DataFrame, months: int) -> float:
    """The share of ``own``, from 0 to 1, that would have forecast the last ``months`` best."""
    earlier = demand.where(F.col("ago") > months).withColumn("ago", F.col("ago") - months)
    truth = demand.where(F.col("ago") <= months).select("product_id", (months + 1 - F.col("ago")).alias("step"), "qty")
    tried = outlook(earlier, months).where("level > 0").join(truth, ["product_id", "step"], "left")
    gap, missed = F.col("own") - F.col("steady"), F.coalesce("qty", F.lit(0)) - F.col("steady")
    best = tried.agg(F.try_divide(F.sum(missed * gap / F.col("level") ** 2), F.sum(gap * gap / F.col("level") ** 2))).first()[0]
    return min(1.0, max(0.0, best or 0.0))


def forecast_demand(sources: Sources, start: dt.date, folder: str, months: int = 6) -> DataFrame:
    """``forecast_qty`` per product sold before ``start``, the first day of a month, and each of the ``months`` from then on.

    Only orders before ``start`` are read. ``folder`` takes the monthly sums, which are read several times.
    """
    demand = materialize(monthly_demand(sources, start), f"{folder}/monthly_demand")
    share = share_of_own(demand, months)
    return outlook(demand, months).select(
        "product_id", F.add_months(F.lit(start), F.col("step") - 1).alias("month"), ((1 - share) * F.col("steady") + share * F.col("own")).alias("forecast_qty"))
