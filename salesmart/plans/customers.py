"""Who buys: customers per product for any period, customers who come back, and sales by region and segment."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions import expressions as X
from salesmart.operators.lookup import lookup_join
from salesmart.params import LoadParams
from salesmart.plans.facts import dated_lines
from salesmart.sources.tables import Sources, distinct_rows

TOTAL = "decimal(38,4)"
#: A sketch has 2 to this power registers: a standard error of about 1.04 / sqrt(2^13), or 1.1 %.
SKETCH_BITS = 13


# ---------------------------------------------------------------- distinct customers


def daily_customers(sources: Sources) -> DataFrame:
    """One sketch of the customers per known product and day with orders.

    A customer counts once in a sketch however often it is added. So repeated rows need no attention, and
    summaries of new days, or of a day that is loaded again, are simply appended to the stored ones.
    """
    lines = sources.sales_order_detail.select("sales_order_id", "product_id")
    known = lookup_join(lines, sources.product.select("product_id").distinct(), "product_id", "left_semi")
    orders = sources.sales_order_header.select("sales_order_id", "customer_id", F.to_date("order_date").alias("day"))
    return known.join(orders, "sales_order_id").groupBy("product_id", "day").agg(F.hll_sketch_agg("customer_id", F.lit(SKETCH_BITS)).alias("customers"))


def merged(column: str = "customers") -> Column:
    return F.hll_union_agg(column).alias("customers")


def with_all_products(summaries: DataFrame, by: str) -> DataFrame:
    """``summaries`` and, under a null product, those of all products together."""
    everything = summaries.groupBy(by).agg(merged()).withColumn("product_id", F.lit(None).cast("bigint"))
    return summaries.unionByName(everything)


def customers_between(summaries: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Distinct customers per product, and of all products (null), from the day ``first`` to ``last``."""
    found = summaries.where(F.col("day").between(F.lit(first), F.lit(last))).groupBy("product_id").agg(merged()).withColumn("period", F.lit(1))
    return with_all_products(found, "period").select("product_id", F.hll_sketch_estimate("customers").alias("customers"))


def customers_by_month(summaries: DataFrame, first: dt.date, last: dt.date, months: int = 12) -> DataFrame:
    """Distinct customers in the ``months`` calendar months that end with each month, for every such period from ``first`` to ``last``.

    Days are merged to months before a month is dealt out to the periods that hold it.
    """
    in_range = summaries.where(F.col("day").between(F.lit(first), F.lit(last)))
    monthly = in_range.groupBy("product_id", F.trunc("day", "month").alias("of")).agg(merged())
    ends = F.sequence("of", F.add_months("of", F.lit(months - 1)), F.expr("INTERVAL 1 MONTH"))
    dealt = with_all_products(monthly, "of").select("product_id", "customers", F.explode(ends).alias("month"))
    whole = F.col("month").between(F.add_months(F.trunc(F.lit(first), "month"), months - 1), F.lit(last))
    return dealt.where(whole).groupBy("month", "product_id").agg(merged()).select("month", "product_id", F.hll_sketch_estimate("customers").alias("customers"))


# ---------------------------------------------------------------- retention


def customer_retention(sources: Sources) -> DataFrame:
    """Customers and their sales per quarter of the first order and quarter since then, also for quarters without any order."""
    orders = distinct_rows(sources.sales_order_header, "sales_order_header", ["customer_id", "order_date", "sub_total"])
    active = orders.groupBy("customer_id", F.to_date(F.date_trunc("quarter", "order_date")).alias("quarter")).agg(F.sum("sub_total").alias("sales"))
    # A customer has one row per quarter here, however many orders it places.
    active = active.withColumn("cohort_quarter", F.min("quarter").over(Window.partitionBy("customer_id")))
    since = (F.months_between("quarter", "cohort_quarter") / 3).cast("int").alias("quarters_since")
    found = active.groupBy("cohort_quarter", since).agg(F.count("*").alias("active_customers"), F.sum("sales").cast(TOTAL).alias("sales"))

    # From here on there are only pairs of quarters.
    latest = F.max(F.add_months("cohort_quarter", F.col("quarters_since") * 3))
    cohorts = found.groupBy("cohort_quarter").agg(F.max(F.when(F.col("quarters_since") == 0, F.col("active_customers"))).alias("customers"))
    steps = F.sequence(F.lit(0), (F.months_between("latest", "cohort_quarter") / 3).cast("int"))
    every = cohorts.join(F.broadcast(found.agg(latest.alias("latest")))).select("cohort_quarter", "customers", F.explode(steps).alias("quarters_since"))
    return every.join(found, ["cohort_quarter", "quarters_since"], "left").select(
        "cohort_quarter", "quarters_since", "customers", F.coalesce("active_customers", F.lit(0).cast("bigint")).alias("active_customers"),
        F.coalesce("sales", F.lit(0).cast(TOTAL)).alias("sales"),
    )


# ---------------------------------------------------------------- regions and segments


def sales_by_region_and_segment(sources: Sources, customers: DataFrame, territories: DataFrame, params: LoadParams = LoadParams()) -> DataFrame:
    """Quantity, gross discount and realised profit per fiscal year, territory and kind of customer, over all channels.

    Lines are summed per customer first, so a customer with very many orders is one row per year when customers are joined.
    Lines of unknown customers, territories or segments count under null.
    """
    lines = dated_lines(sources, ["product_id", "order_qty", "unit_price", "unit_price_discount", "line_total"], ("customer_id",))
    in_calendar = (F.col("order_date") == F.date_trunc("day", "order_date")) & F.col("order_date").between(X.ts_lit(params.start), X.ts_lit(params.end))
    costs = distinct_rows(sources.product, "product", ["standard_cost"])
    year = X.fiscal_year("order_date", params.fiscal_start_month).cast("smallint").alias("fiscal_year")
    per_customer = lookup_join(lines.where(in_calendar), costs, "product_id").groupBy("customer_id", year).agg(
        F.sum("order_qty").alias("order_qty"),
        F.sum(X.line_gross_discount("unit_price", "unit_price_discount", "order_qty")).alias("gross_discount"),
        F.sum(X.line_profit("line_total", "order_qty", "standard_cost")).alias("profit"),
    )
    known = distinct_rows(customers, "sales_customer", ["territory_id", "segment"]).withColumnRenamed("territory_id", "_territory")
    places = distinct_rows(territories, "sales_territory", ["name", "country"]).withColumnRenamed("name", "region")
    rows = per_customer.join(known, "customer_id", "left").withColumn("segment", X.name_key("segment"))
    rows = lookup_join(rows, places.withColumn("_territory", F.col("territory_id")), "_territory", "left")
    return rows.groupBy("fiscal_year", "territory_id", "region", "country", "segment").agg(
        F.sum("order_qty").alias("order_qty"), F.sum("gross_discount").cast(TOTAL).alias("gross_discount"),
        F.round(F.sum("profit"), 4).cast(TOTAL).alias("profit_margin"),
    )
