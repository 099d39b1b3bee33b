"""Analyses over the star schema: sales by calendar, product, style and associate.

Each function takes the fact and dimension DataFrames.  Dimensions are small
and join through size-checked lookups; the fact is aggregated with partial
aggregation before any shuffle, so group sizes never concentrate in a task.
Sums are exact decimal sums (``decimal(38,4)``) and quantities ``bigint``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions import expressions as X
from salesmart.operators.lookup import lookup_join

SUM_MONEY = "decimal(38,4)"


def measures() -> list:
    return [
        F.sum("order_qty").cast("bigint").alias("order_qty"),
        F.sum("gross_discount").cast(SUM_MONEY).alias("gross_discount"),
        F.sum("profit_margin").cast(SUM_MONEY).alias("profit_margin"),
    ]


def star_join(fact: DataFrame, dim_date: DataFrame, dim_product: DataFrame, dim_sales_associate: DataFrame) -> DataFrame:
    """Every fact row with all attributes of its date, product and associate.

    Clashing names are prefixed: ``fact_profit_margin`` / ``product_profit_margin``
    and ``product_`` / ``associate_`` for the two dimensions' version columns.
    """
    f = fact.withColumnRenamed("profit_margin", "fact_profit_margin")
    p = dim_product.select(
        "product_key", "product_name", "product_number", "days_on_the_market", "average_rating", "product_style",
        F.col("profit_margin").alias("product_profit_margin"),
        F.col("effective_date").alias("product_effective_date"),
        F.col("expiration_date").alias("product_expiration_date"),
        F.col("current_status").alias("product_current_status"),
    )
    a = dim_sales_associate.select(
        "sales_associate_key", "last_name", "first_name", "commission", "sales_year", "total_sales",
        "total_sales_previous_year", "change_in_sales", "change_in_sales_percentage", "difference",
        F.col("effective_date").alias("associate_effective_date"),
        F.col("expiration_date").alias("associate_expiration_date"),
        F.col("current_status").alias("associate_current_status"),
    )
    joined = lookup_join(f, dim_date, "date_key")
    joined = lookup_join(joined, p, "product_key")
    joined = lookup_join(joined, a, "sales_associate_key")
    return joined.select(
        "sale_id", "order_qty", "gross_discount", "fact_profit_margin",
        "date_key", "date", "month", "quarter", "year", "fiscal_year", "quarter_fiscal_year", "strategy_cycle",
        "product_key", "product_name", "product_number", "days_on_the_market", "average_rating", "product_style",
        "product_profit_margin", "product_effective_date", "product_expiration_date", "product_current_status",
        "sales_associate_key", "last_name", "first_name", "commission", "sales_year", "total_sales",
        "total_sales_previous_year", "change_in_sales", "change_in_sales_percentage", "difference",
        "associate_effective_date", "associate_expiration_date", "associate_current_status",
    )


def sales_performance(fact: DataFrame, dims: dict, by: list[str]) -> DataFrame:
    """Quantity, gross discount and realised profit grouped by any dimension attributes.

    ``dims`` maps a fact key column to its dimension; only the dimensions that
    hold a requested attribute are joined.
    """
    out = fact
    for key, dim in dims.items():
        wanted = [c for c in by if c in dim.columns and c != key]
        if wanted:
            out = lookup_join(out, dim.select(key, *wanted), key)
    return out.groupBy(*by).agg(*measures())


def sales_by_fiscal_quarter_and_style(fact, dim_date, dim_product) -> DataFrame:
    out = sales_performance(fact, {"date_key": dim_date, "product_key": dim_product},
                            ["fiscal_year", "quarter_fiscal_year", "product_style"])
    return out.select("fiscal_year", "quarter_fiscal_year", "product_style", "order_qty", "gross_discount", "profit_margin")


def sales_by_calendar_month(fact, dim_date) -> DataFrame:
    return sales_performance(fact, {"date_key": dim_date}, ["year", "month"])


def sales_by_strategy_cycle(fact, dim_date, dim_product) -> DataFrame:
    return sales_performance(fact, {"date_key": dim_date, "product_key": dim_product}, ["strategy_cycle", "product_style"])


def daily_sales(fact, dim_date) -> DataFrame:
    per_day = fact.groupBy("date_key").agg(*measures())
    out = lookup_join(per_day, dim_date.select("date_key", "date"), "date_key")
    return out.select("date_key", "date", "order_qty", "gross_discount", "profit_margin")


def monthly_product_sales(fact, dim_date) -> DataFrame:
    out = sales_performance(fact, {"date_key": dim_date}, ["product_key", "year", "month"])
    return out.select("product_key", "year", "month", "order_qty", "gross_discount", "profit_margin")


def sales_by_associate_fiscal_year(fact, dim_date, dim_sales_associate) -> DataFrame:
    a = dim_sales_associate.select(
        "sales_associate_key",
        X.name_key("last_name").alias("last_name_key"),
        X.name_key("first_name").alias("first_name_key"),
    )
    out = lookup_join(fact, dim_date.select("date_key", "fiscal_year"), "date_key")
    out = lookup_join(out, a, "sales_associate_key")
    return out.groupBy("last_name_key", "first_name_key", "fiscal_year").agg(*measures())


def sales_by_associate_year(fact, dim_sales_associate) -> DataFrame:
    per_key = fact.where(F.col("sales_associate_key").isNotNull()).groupBy("sales_associate_key").agg(*measures())
    a = dim_sales_associate.select("sales_associate_key", "last_name", "first_name", "sales_year", "total_sales")
    out = lookup_join(per_key, a, "sales_associate_key")
    return out.select(
        "sales_associate_key", "last_name", "first_name", "sales_year", "total_sales",
        "order_qty", "gross_discount", "profit_margin",
    )


def product_totals(fact: DataFrame) -> DataFrame:
    return fact.groupBy("product_key").agg(*measures())


def product_profitability(fact, dim_product) -> DataFrame:
    p = dim_product.select(
        "product_key", "product_number", "product_name", "product_style",
        F.col("profit_margin").alias("unit_margin"), "average_rating",
    )
    out = lookup_join(product_totals(fact), p, "product_key")
    return out.select(
        "product_key", "product_number", "product_name", "product_style", "unit_margin", "average_rating",
        "order_qty", "gross_discount", F.col("profit_margin").alias("realised_profit"),
    )


def top_products_by_profit(fact, dim_product, k: int = 10) -> DataFrame:
    """Products ranked by realised profit; every product with rank <= k, ties included.

    rank = 1 + number of products with strictly higher profit, so rank <= k
    exactly when a product's profit is at least the k-th highest value.  That
    value comes from a distributed top-k (each partition keeps k rows); only
    the products at or above it are ranked, in a set of about k rows.
    """
    totals = product_totals(fact).select("product_key", F.col("profit_margin").alias("realised_profit"))
    kth = totals.orderBy(F.col("realised_profit").desc()).limit(k).agg(F.min("realised_profit")).first()[0]
    if kth is None:
        top = totals.limit(0)
    else:
        top = totals.where(F.col("realised_profit") >= F.lit(kth).cast(SUM_MONEY))
    ranked = top.withColumn("rank", F.rank().over(Window.orderBy(F.col("realised_profit").desc())).cast("int"))
    out = lookup_join(ranked, dim_product.select("product_key", "product_number", "product_name"), "product_key")
    return out.select("rank", "product_key", "product_number", "product_name", "realised_profit")


def products_never_sold(fact, dim_product) -> DataFrame:
    sold = fact.select("product_key").distinct()
    out = dim_product.join(sold, "product_key", "left_anti")
    return out.select("product_key", "product_number", "product_name", "product_style", "days_on_the_market")


def fiscal_year_style_growth(fact, dim_date, dim_product) -> DataFrame:
    """Realised profit per style and fiscal year against the style's previous fiscal year with sales."""
    per = sales_performance(fact, {"date_key": dim_date, "product_key": dim_product}, ["product_style", "fiscal_year"])
    w = Window.partitionBy("product_style").orderBy("fiscal_year")
    per = per.withColumn("previous_profit", F.lag("profit_margin", 1).over(w))
    per = per.withColumn("change", (F.col("profit_margin") - F.col("previous_profit")).cast(SUM_MONEY))
    return per.select(
        "product_style", "fiscal_year", "order_qty", "profit_margin", "previous_profit", "change",
        X.trend("change").alias("difference"),
    )


def top_associates_per_year(dim_sales_associate: DataFrame, k: int = 3) -> DataFrame:
    """The top ``k`` associate rows of each sales year by total sales, ties included."""
    w = Window.partitionBy("sales_year").orderBy(F.col("total_sales").desc())
    ranked = dim_sales_associate.withColumn("rank", F.rank().over(w).cast("int"))
    return ranked.where(F.col("rank") <= k).select(
        "sales_year", "rank", "sales_associate_key", "last_name", "first_name", "total_sales",
        "change_in_sales_percentage", "difference",
    )


def associate_trend_counts(dim_sales_associate: DataFrame) -> DataFrame:
    d = F.col("difference")
    return dim_sales_associate.groupBy("sales_year").agg(
        F.count_if(d == X.TREND_UP).cast("bigint").alias("up"),
        F.count_if(d == X.TREND_DOWN).cast("bigint").alias("down"),
        F.count_if(d == X.TREND_SAME).cast("bigint").alias("same"),
        F.count_if(d == X.TREND_FIRST).cast("bigint").alias("first"),
    )


def products_in_margin_range(dim_product: DataFrame, lo, hi) -> DataFrame:
    """Products whose unit margin lies in [lo, hi]; the filter reaches the Parquet scan."""
    lo_c = F.lit(lo).cast("decimal(19,4)")
    hi_c = F.lit(hi).cast("decimal(19,4)")
    return dim_product.where(F.col("profit_margin").between(lo_c, hi_c))


def sales_by_order_channel(loaded_lines: DataFrame) -> DataFrame:
    """Orders, lines, quantity, gross discount and realised profit per order year and online flag.

    ``loaded_lines`` are the order lines that reach the fact that keeps lines
    without an associate, carrying their order's ``order_date`` and
    ``online_order_flag``, so the two channels of a year add up to that
    fact's quantity and discount for the year.  Profit is
    the exact line profit summed per group and rounded to 4 places.  Lines
    aggregate partially before the shuffle; the order count distinct-aggregates
    on (year, flag, order id), spreading even a dominant channel over tasks.
    """
    return loaded_lines.groupBy(F.year("order_date").alias("year"), "online_order_flag").agg(
        F.countDistinct("sales_order_id").cast("bigint").alias("orders"),
        F.count(F.lit(1)).cast("bigint").alias("order_lines"),
        F.sum("order_qty").cast("bigint").alias("order_qty"),
        F.sum("gross_discount").cast(SUM_MONEY).alias("gross_discount"),
        F.round(F.sum("line_profit"), 4).cast(SUM_MONEY).alias("profit_margin"),
    )


def associate_commissions(year_totals: DataFrame, bonuses: DataFrame) -> DataFrame:
    """Commission owed per associate and calendar year beside the associate's bonus.

    ``year_totals`` holds one row per associate name, commission rate and
    year with its order sales; the commission owed is the rate times those
    sales, rounded half up to 4 places.  ``bonuses`` (one row per associate,
    bounded by the number of sales people) joins through a size-checked lookup.
    """
    joined = lookup_join(year_totals, bonuses, ["last_name_key", "first_name_key", "commission_pct"], "left")
    return joined.select(
        "last_name", "first_name", "commission_pct", "sales_year", "total_sales",
        X.round_money(F.col("total_sales") * F.col("commission_pct")).alias("commission_owed"),
        F.col("bonus").cast(SUM_MONEY).alias("bonus"),
        "sales_people",
    )
