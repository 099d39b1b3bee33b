"""Resolution of order lines to dimension keys and the sales fact roll-up.

Plan shape, chosen for large order volumes:

* Orders are de-duplicated on ``sales_order_id`` and resolved to their date
  key and associate key against small, size-checked lookups (calendar,
  sales people, people, associate-years); these are map-side joins.
* Lines and orders are dealt out by ``sales_order_id`` once, to so many tasks
  that each gets a bounded number of lines. Copies of a line name the same
  order, so that one shuffle and one sort serve both dropping them and the join
  with the resolved orders, the one large-to-large join.
* Products are resolved through one lookup that joins the two small product
  tables first (source id -> product number -> product key, with cost).
* The roll-up to (date, product, associate) deals lines out by all three keys,
  to as many tasks again. A product or associate carrying a large share of lines
  is spread over its days, and each task sums a bounded number of groups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions import expressions as X
from salesmart.operators.lookup import lookup_join
from salesmart.plans.dimensions import named_sales_people
from salesmart.sources.tables import IDENTITY, Sources, distinct_rows

LINE_COLUMNS = ["sales_order_id", "product_id", "order_qty", "unit_price", "unit_price_discount", "line_total"]
FACT_KEYS = ["date_key", "product_key", "sales_associate_key"]
#: Order lines that one task sorts and joins at a time: this bounds its memory, however many lines there are.
LINES_PER_TASK = 500_000

REASONS = ("no_order", "date_not_in_calendar", "unknown_product", "no_sales_person", "unknown_sales_person")
LOADED = "loaded"


class LookupConflict(ValueError):
    """An associate name and year match more than one associate row."""


def associate_names(dim_sales_associate: DataFrame) -> DataFrame:
    """Name keys, year and key of the dimension's current rows."""
    d = dim_sales_associate
    if "current_status" in d.columns:
        d = d.where(F.col("current_status") == X.CURRENT)
    return d.select(
        X.name_key("last_name").alias("last_name_key"),
        X.name_key("first_name").alias("first_name_key"),
        "sales_year",
        "sales_associate_key",
    )


NAME_AND_YEAR = ["last_name_key", "first_name_key", "sales_year"]


def associate_lookup(dim_sales_associate: DataFrame) -> DataFrame:
    """(name keys, year) -> associate key; the lowest where several rows match, so that no line is counted twice."""
    return associate_names(dim_sales_associate).groupBy(*NAME_AND_YEAR).agg(F.min("sales_associate_key").alias("sales_associate_key"))


def refuse_conflicts(dim_sales_associate: DataFrame) -> None:
    found = lookup_conflicts(dim_sales_associate).limit(5).collect()
    if found:
        raise LookupConflict(f"associate names and years match several associate rows: {found}")


def lookup_conflicts(dim_sales_associate: DataFrame) -> DataFrame:
    """Name keys and years matching two or more associate rows."""
    return (
        associate_names(dim_sales_associate)
        .groupBy(*NAME_AND_YEAR)
        .agg(F.count(F.lit(1)).alias("associate_rows"))
        .where(F.col("associate_rows") > 1)
    )


def tasks_for_lines(sources: Sources) -> int:
    """Number of tasks to deal order lines out to: one per core at least, and more once they would get over ``LINES_PER_TASK``."""
    lines = sources.sales_order_detail
    return max(lines.sparkSession.sparkContext.defaultParallelism, -(-lines.count() // LINES_PER_TASK))


def distinct_by_order(sources: Sources, name: str, columns: list[str], tasks: int) -> DataFrame:
    """One row per identity of the order extract ``name``, with all rows of an order in the same one of ``tasks`` partitions.

    Copies lie next to each other once the rows are sorted by order, as the join of lines with orders needs them anyway.
    """
    key = list(dict.fromkeys(["sales_order_id", *IDENTITY[name]]))
    rows = sources.table(name).select(*dict.fromkeys([*key, *columns])).repartition(tasks, "sales_order_id")
    copy = F.row_number().over(Window.partitionBy(*key).orderBy(key[-1]))
    return rows.withColumn("_copy", copy).where("_copy = 1").drop("_copy")


def resolved_orders(
    sources: Sources, dim_date: DataFrame, dim_sales_associate: DataFrame, tasks: int, order_columns: tuple = ()
) -> DataFrame:
    """One row per order with its date key and associate key (null when unresolved) and flags.

    ``order_columns`` names further header columns carried along, for
    analyses that split sales by an order attribute.
    """
    extra = [c for c in order_columns if c not in ("order_date", "sales_person_id")]
    orders = distinct_by_order(sources, "sales_order_header", ["order_date", "sales_person_id", *extra], tasks)
    dates = dim_date.select(F.col("date").alias("order_date"), "date_key")
    o = lookup_join(orders, dates, "order_date", "left")
    people = named_sales_people(sources).select(
        "sales_person_id", "last_name_key", "first_name_key", F.lit(True).alias("_named")
    )
    o = lookup_join(o, people, "sales_person_id", "left")
    o = o.withColumn("sales_year", F.year("order_date"))
    o = lookup_join(o, associate_lookup(dim_sales_associate), NAME_AND_YEAR, "left")
    return o.select(
        "sales_order_id",
        "order_date",
        "date_key",
        "sales_person_id",
        F.coalesce(F.col("_named"), F.lit(False)).alias("person_known"),
        "sales_associate_key",
        *extra,
    )


def dated_lines(sources: Sources, columns: list[str], order_columns: tuple = ()) -> DataFrame:
    """Distinct order lines (``columns``) of existing orders, with the order's date and ``order_columns``; the lines are shuffled once."""
    tasks = tasks_for_lines(sources)
    orders = distinct_by_order(sources, "sales_order_header", ["order_date", *order_columns], tasks)
    return distinct_by_order(sources, "sales_order_detail", columns, tasks).join(orders, "sales_order_id")


def product_lookup(sources: Sources, dim_product: DataFrame) -> DataFrame:
    """Source product id -> product key and current standard cost."""
    products = distinct_rows(sources.product, "product", ["product_number", "standard_cost"])
    d = dim_product
    if "current_status" in d.columns:
        d = d.where(F.col("current_status") == X.CURRENT)
    keyed = lookup_join(products, d.select("product_number", "product_key"), "product_number")
    return keyed.select("product_id", "product_key", "standard_cost")


def resolve_lines(
    sources: Sources,
    dim_date: DataFrame,
    dim_product: DataFrame,
    dim_sales_associate: DataFrame,
    all_lines: bool = False,
    order_columns: tuple = (),
    allow_conflicts: bool = False,
) -> DataFrame:
    """Distinct order lines with their three keys, line measures and the reason they (do not) load.

    With ``all_lines`` every distinct line is kept (orphans included) and
    ``reason`` names the first failing rule; otherwise only lines whose order
    exists are kept, which lets the large join stay an inner join.  Header
    columns named in ``order_columns`` ride along through the same join.

    Raises ``LookupConflict`` if a name and year match several associates;
    ``allow_conflicts`` is for counts of lines, which don't depend on which one it is.
    """
    if not allow_conflicts:
        refuse_conflicts(dim_sales_associate)
    tasks = tasks_for_lines(sources)
    lines = distinct_by_order(sources, "sales_order_detail", LINE_COLUMNS, tasks)
    orders = resolved_orders(sources, dim_date, dim_sales_associate, tasks, order_columns).withColumn("_order", F.lit(True))
    joined = lines.join(orders, "sales_order_id", "left" if all_lines else "inner")
    joined = lookup_join(joined, product_lookup(sources, dim_product), "product_id", "left")
    reason = (
        F.when(F.col("_order").isNull(), F.lit("no_order"))
        .when(F.col("date_key").isNull(), F.lit("date_not_in_calendar"))
        .when(F.col("product_key").isNull(), F.lit("unknown_product"))
        .when(F.col("sales_person_id").isNull(), F.lit("no_sales_person"))
        .when(~F.col("person_known") | F.col("sales_associate_key").isNull(), F.lit("unknown_sales_person"))
        .otherwise(F.lit(LOADED))
    )
    return joined.select(
        "sales_order_detail_id",
        "sales_order_id",
        "date_key",
        "product_key",
        "sales_associate_key",
        "order_qty",
        X.line_gross_discount("unit_price", "unit_price_discount", "order_qty").alias("gross_discount"),
        X.line_profit("line_total", "order_qty", "standard_cost").alias("line_profit"),
        "line_total",
        reason.alias("reason"),
        *order_columns,
    )


def loadable_lines(resolved: DataFrame, keep_unassigned: bool = False) -> DataFrame:
    """Lines that reach the fact; with ``keep_unassigned`` also those without an associate."""
    if not keep_unassigned:
        return resolved.where(F.col("reason") == LOADED)
    return resolved.where(F.col("reason").isin(LOADED, "no_sales_person", "unknown_sales_person")).withColumn(
        "sales_associate_key",
        F.when(F.col("reason") == LOADED, F.col("sales_associate_key")).otherwise(F.lit(None).cast("int")),
    )


def fact_rollup(lines: DataFrame, tasks: int) -> DataFrame:
    """Sum lines to the fact grain in ``tasks`` tasks, before keys and narrowing (order_qty still bigint)."""
    agg = lines.repartition(tasks, *FACT_KEYS).groupBy(*FACT_KEYS).agg(
        F.sum("order_qty").alias("order_qty"),
        F.sum("gross_discount").alias("gross_discount"),
        F.sum("line_profit").alias("_profit"),
    )
    return agg.select(
        "order_qty",
        F.col("gross_discount").cast(X.MONEY).alias("gross_discount"),
        X.round_money("_profit").alias("profit_margin"),
        *FACT_KEYS,
    )


def fact_order(keep_unassigned: bool = False) -> list:
    if keep_unassigned:
        return [F.col("date_key").asc(), F.col("product_key").asc(), F.col("sales_associate_key").asc_nulls_last()]
    return [F.col(k).asc() for k in FACT_KEYS]
