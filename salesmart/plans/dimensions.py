"""Builders of the three dimensions: calendar days, products and yearly sales associates.

Builders return rows *before* narrowing to the declared types (for example
``days_on_the_market`` is still an int), so width checks can see values that
would not fit; ``schema.conform`` narrows them afterwards.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesmart.functions import expressions as X
from salesmart.operators.lookup import lookup_join
from salesmart.operators.tasks import dealt_out
from salesmart.sources.tables import Sources, distinct_rows

# ---------------------------------------------------------------- dim_date


def build_dim_date(
    spark: SparkSession, start: dt.date, end: dt.date, fiscal_start_month: int = 6, cycle_years: int = 3
) -> DataFrame:
    """One row per day from ``start`` to ``end`` inclusive; just ``start`` when ``start`` is after ``end``.

    ``date_key`` numbers the days 1..n in date order.  The calendar is
    generated from its two bounds by ``sequence``, so its size depends only on
    the date range.
    """
    s = F.lit(start.isoformat()).cast("date")
    e = F.greatest(s, F.lit(end.isoformat()).cast("date"))
    days = spark.range(1).select(F.explode(F.sequence(s, e)).alias("day"))
    d = F.col("day")
    return days.select(
        (F.datediff(d, s) + 1).cast("int").alias("date_key"),
        d.cast("timestamp_ntz").alias("date"),
        F.month(d).alias("month"),
        F.quarter(d).alias("quarter"),
        F.year(d).alias("year"),
        X.fiscal_year(d, fiscal_start_month).alias("fiscal_year"),
        X.fiscal_quarter(d, fiscal_start_month).alias("quarter_fiscal_year"),
        X.strategy_cycle(d, start, cycle_years).alias("strategy_cycle"),
    )


# ---------------------------------------------------------------- dim_product

PRODUCT_COLUMNS = [
    "product_id", "name", "product_number", "style", "list_price", "standard_cost",
    "sell_start_date", "sell_end_date",
]


def rating_stats(ratings: DataFrame) -> DataFrame:
    """Per product id: sum of ratings in tenths and their number.

    Aggregating before the join with products keeps the join small, and the
    partial aggregate absorbs products that draw a large share of ratings.
    """
    return ratings.groupBy("product_id").agg(
        F.sum(X.rating_tenths("rating")).alias("rating_tenths"),
        F.count("rating").alias("rating_count"),
    )


def product_values(products: DataFrame, stats: DataFrame, as_of, by: tuple = ()) -> DataFrame:
    """Dimension values of product rows (without key and version columns).

    Rows equal in name, number, days on the market, unit margin and style
    (and the ``by`` columns) merge into one, their ratings pooled; with unique
    product numbers that is one row per product.  Ratings of unknown products
    never join.  ``as_of`` is a datetime or a column (one per extract row).
    """
    as_of_col = as_of if not isinstance(as_of, (dt.datetime, dt.date)) else X.ts_lit(as_of)
    p = lookup_join(products.select(*PRODUCT_COLUMNS, *by), stats, "product_id", "left")
    values = p.select(
        *by,
        F.col("name").alias("product_name"),
        "product_number",
        X.days_on_market("sell_start_date", "sell_end_date", as_of_col).alias("days_on_the_market"),
        (F.col("list_price") - F.col("standard_cost")).alias("profit_margin"),
        X.style_label("style").alias("product_style"),
        "rating_tenths",
        "rating_count",
    )
    grouped = values.groupBy(
        *by, "product_name", "product_number", "days_on_the_market", "profit_margin", "product_style"
    ).agg(F.sum("rating_tenths").alias("rating_tenths"), F.sum("rating_count").alias("rating_count"))
    return grouped.select(
        *by,
        "product_name",
        "product_number",
        "days_on_the_market",
        X.mean_rating("rating_tenths", "rating_count").alias("average_rating"),
        "profit_margin",
        "product_style",
    )


def with_version(df: DataFrame, effective: dt.datetime) -> DataFrame:
    """Open a row version at ``effective``: open end 9999-12-31 and status Current."""
    return df.withColumns(
        {
            "effective_date": X.ts_lit(effective),
            "expiration_date": X.ts_lit(X.FAR_FUTURE),
            "current_status": F.lit(X.CURRENT),
        }
    )


def product_dimension_rows(sources: Sources, ratings: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Product dimension rows with version columns, before keys are assigned."""
    products = distinct_rows(sources.product, "product", PRODUCT_COLUMNS)
    return with_version(product_values(products, rating_stats(ratings), as_of), as_of)


# ---------------------------------------------------------------- dim_sales_associate


def named_sales_people(sources: Sources) -> DataFrame:
    """Sales people that have a person row, with their names, name keys and commission."""
    sp = distinct_rows(sources.sales_person, "sales_person", ["commission_pct"])
    pe = distinct_rows(sources.person, "person", ["first_name", "last_name"])
    named = sp.join(pe, "business_entity_id")
    return named.select(
        F.col("business_entity_id").alias("sales_person_id"),
        "last_name",
        "first_name",
        X.name_key("last_name").alias("last_name_key"),
        X.name_key("first_name").alias("first_name_key"),
        "commission_pct",
    )


def associate_bonuses(sources: Sources) -> DataFrame:
    """Per associate (name keys and commission rate): the summed bonus and number of sales people merged in."""
    sp = distinct_rows(sources.sales_person, "sales_person", ["commission_pct", "bonus"])
    pe = distinct_rows(sources.person, "person", ["first_name", "last_name"])
    named = sp.join(pe, "business_entity_id")
    return named.groupBy(
        X.name_key("last_name").alias("last_name_key"),
        X.name_key("first_name").alias("first_name_key"),
        "commission_pct",
    ).agg(F.sum("bonus").alias("bonus"), F.count(F.lit(1)).cast("bigint").alias("sales_people"))


def associate_year_totals(sources: Sources) -> DataFrame:
    """Total order subtotal per associate name, commission and calendar year.

    Copies of orders are dropped in tasks with a bounded number of orders.
    These are first reduced per sales person id and year (a partial
    aggregate absorbs a sales person who takes a large share of the orders),
    then the small result is named and merged on name keys.
    """
    columns = ["sales_order_id", "sales_person_id", "order_date", "sub_total"]
    orders = distinct_rows(dealt_out(sources.sales_order_header.select(*columns), "sales_order_id"), "sales_order_header")
    per_person = (
        orders.where(F.col("sales_person_id").isNotNull())
        .groupBy("sales_person_id", F.year("order_date").alias("sales_year"))
        .agg(F.sum("sub_total").alias("total_sales"))
    )
    named = lookup_join(per_person, named_sales_people(sources), "sales_person_id")
    return named.groupBy("last_name_key", "first_name_key", "commission_pct", "sales_year").agg(
        F.min("last_name").alias("last_name"),
        F.min("first_name").alias("first_name"),
        F.sum("total_sales").cast(X.MONEY).alias("total_sales"),
    )


def associate_values(totals: DataFrame) -> DataFrame:
    """Year-over-year comparison within each name, in order of year then commission.

    The previous row is the previous year *with sales*.  The window is
    partitioned by name, so each task holds the few rows of one name.
    """
    w = Window.partitionBy("last_name_key", "first_name_key").orderBy("sales_year", "commission_pct")
    prev = totals.withColumn("total_sales_previous_year", F.lag("total_sales", 1).over(w))
    prev = prev.withColumn("change_in_sales", F.col("total_sales") - F.col("total_sales_previous_year"))
    prev = prev.withColumn(
        "_ratio", X.ratio_ten_thousandths("change_in_sales", "total_sales_previous_year")
    )
    return prev.select(
        "last_name_key",
        "first_name_key",
        "commission_pct",
        "last_name",
        "first_name",
        X.percent_text("commission_pct").alias("commission"),
        "sales_year",
        "total_sales",
        "total_sales_previous_year",
        F.col("change_in_sales").cast(X.MONEY).alias("change_in_sales"),
        X.percent_text_from_ten_thousandths("_ratio").alias("change_in_sales_percentage"),
        X.trend("change_in_sales").alias("difference"),
    )


ASSOCIATE_ORDER = ["last_name_key", "first_name_key", "sales_year", "commission_pct"]


def associate_dimension_rows(sources: Sources, as_of: dt.datetime) -> DataFrame:
    """Associate dimension rows with version columns and natural keys, before surrogate keys."""
    return with_version(associate_values(associate_year_totals(sources)), as_of)
