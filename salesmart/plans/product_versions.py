"""Sales per product version: each order line is credited to the version of its product at the order date.

The versions of a product travel as one short array, and every row of sales picks one element of it. So a line can
never be counted twice, whatever the intervals are, and no range join is needed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.functions import expressions as X
from salesmart.operators.history import versions_from_states
from salesmart.operators.lookup import lookup_join
from salesmart.params import LoadParams
from salesmart.plans.facts import dated_lines
from salesmart.sources.tables import Sources, distinct_rows

TRACKED = ["product_name", "unit_margin", "product_style"]
TOTAL = "decimal(38,4)"


def product_versions(product: DataFrame, archive: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Versions per product number from the earlier extracts and the current master, which counts as of ``as_of``."""
    columns = ["product_number", "name", "list_price", "standard_cost", "style"]
    earlier = distinct_rows(archive, "product_archive", columns).withColumnRenamed("snapshot_at", "effective_date")
    states = earlier.unionByName(distinct_rows(product, "product", columns).withColumn("effective_date", X.ts_lit(as_of)))
    return versions_from_states(
        states.select(
            "product_number", "effective_date", F.col("name").alias("product_name"),
            (F.col("list_price") - F.col("standard_cost")).cast(X.MONEY).alias("unit_margin"), X.style_label("style").alias("product_style"),
        ),
        ["product_number"], TRACKED,
    )


def version_at(versions: Column, at: Column) -> Column:
    """The element of ``versions`` (in order of time, without gaps) valid at ``at``; the first one for an earlier time."""
    return F.coalesce(F.try_element_at(F.filter(versions, lambda v: v["effective_date"] <= at), F.lit(-1)), F.get(versions, F.lit(0)))


def sales_by_product_version(sources: Sources, versions: DataFrame, params: LoadParams = LoadParams()) -> DataFrame:
    """Quantity, gross discount and realised profit per version that has order lines.

    Lines count with or without a sales associate, if their order's date is a day of the calendar and the product is known.
    """
    lines = dated_lines(sources, ["product_id", "order_qty", "unit_price", "unit_price_discount", "line_total"])
    in_calendar = (F.col("order_date") == F.date_trunc("day", "order_date")) & F.col("order_date").between(X.ts_lit(params.start), X.ts_lit(params.end))
    in_time = versions.groupBy("product_number").agg(F.sort_array(F.collect_list(F.struct("effective_date", "expiration_date", *TRACKED))).alias("versions"))
    starts = F.transform("versions", lambda v, i: F.struct(v["effective_date"], i.alias("place"))).alias("starts")
    products = distinct_rows(sources.product, "product", ["product_number", "standard_cost"]).join(in_time.select("product_number", starts), "product_number")
    # Lines are summed per version at once: days or months would leave nearly as many groups as there are lines.
    credited = lookup_join(lines.where(in_calendar), products, "product_id").withColumn("place", version_at(F.col("starts"), F.col("order_date"))["place"])
    sums = credited.groupBy("product_number", "place").agg(
        F.sum("order_qty").alias("order_qty"),
        F.sum(X.line_gross_discount("unit_price", "unit_price_discount", "order_qty")).cast(TOTAL).alias("gross_discount"),
        F.round(F.sum(F.col("line_total") - F.col("order_qty") * F.col("standard_cost")), 4).cast(TOTAL).alias("profit_margin"),
    )
    return sums.join(in_time, "product_number").withColumn("version", F.get("versions", F.col("place"))).select(
        "product_number", "version.*", "order_qty", "gross_discount", "profit_margin")
