"""Reports on the source extracts and on how order lines resolve.

They size and explain what the warehouse loads leave out: repeated
deliveries, late changes, orphan lines, unknown product ids, header totals
that disagree with their lines, orders without a resolvable sales person,
and rating files that were refused.
"""

from __future__ import annotations

from dataclasses import fields

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions import expressions as X
from salesmart.operators.lookup import lookup_join
from salesmart.plans.dimensions import named_sales_people
from salesmart.plans.facts import LOADED, lookup_conflicts
from salesmart.sources import rating_files as RF
from salesmart.sources.staging import staged_ratings
from salesmart.sources.tables import IDENTITY, Sources, distinct_rows

LATE_AFTER_DAYS = 30


def rating_file_report(sources: Sources) -> DataFrame:
    """Per delivered rating file: deliveries, acceptance, staged ratings, survey date and arrival lag."""
    csv = RF.csv_file_verdicts(sources.rating_csv_files).withColumn("kind", F.lit("csv"))
    js = RF.json_file_verdicts(sources.rating_json_files).withColumn("kind", F.lit("json"))
    files = csv.unionByName(js)
    survey = RF.survey_date(F.col("file_name"))
    return files.select(
        "file_name", "kind", F.col("deliveries").cast("bigint").alias("deliveries"), "accepted",
        F.col("ratings").cast("bigint").alias("ratings"),
        survey.alias("survey_date"),
        F.datediff(F.to_date("received_at"), survey).cast("int").alias("lag_days"),
    )


def _delay(order_date: str, modified: str):
    seconds = F.expr(f"timestampdiff(SECOND, {order_date}, {modified})")
    return seconds, F.floor(seconds / 86400)


def late_change_report(sources: Sources) -> DataFrame:
    """Per table and order year: distinct rows, rows changed over 30 days after the order, largest delay."""
    headers = distinct_rows(sources.sales_order_header, "sales_order_header", ["order_date", "modified_date"])
    lines = distinct_rows(sources.sales_order_detail, "sales_order_detail", ["sales_order_id", "modified_date"])
    order_dates = headers.select("sales_order_id", "order_date")
    lines = lines.join(order_dates, "sales_order_id")

    def summarise(df: DataFrame, name: str) -> DataFrame:
        late = F.col("modified_date") > F.col("order_date") + F.expr(f"INTERVAL {LATE_AFTER_DAYS} DAYS")
        _, days = _delay("order_date", "modified_date")
        return df.groupBy(F.year("order_date").alias("year")).agg(
            F.count(F.lit(1)).cast("bigint").alias("rows"),
            F.count_if(late).cast("bigint").alias("late_rows"),
            F.max(days).cast("int").alias("max_delay_days"),
        ).select(F.lit(name).alias("table_name"), "year", "rows", "late_rows", "max_delay_days")

    return summarise(headers, "sales_order_header").unionByName(summarise(lines, "sales_order_detail"))


def source_repeated_rows(sources: Sources) -> DataFrame:
    """Per extract: rows, distinct identities and rows delivered more than once."""
    parts = []
    for name in (f.name for f in fields(Sources)):
        key = list(IDENTITY[name])
        df = sources.table(name).select(*key)
        counted = df.agg(
            F.count(F.lit(1)).cast("bigint").alias("rows"),
            F.count_distinct(*[F.col(k) for k in key]).cast("bigint").alias("distinct_keys"),
        )
        parts.append(counted.select(
            F.lit(name).alias("table_name"), "rows", "distinct_keys",
            (F.col("rows") - F.col("distinct_keys")).alias("repeated_rows"),
        ))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def orphan_order_lines(sources: Sources) -> DataFrame:
    """Distinct lines whose order is missing from the header extract, all columns unchanged."""
    lines = sources.sales_order_detail
    orphans = lines.join(sources.sales_order_header.select("sales_order_id"), "sales_order_id", "left_anti")
    return distinct_rows(orphans, "sales_order_detail").select(*lines.columns)


def unknown_product_references(sources: Sources) -> DataFrame:
    """Product ids used by lines, reviews and accepted rating files that match no product."""
    lines = distinct_rows(sources.sales_order_detail, "sales_order_detail", ["product_id"])
    reviews = distinct_rows(sources.product_review, "product_review", ["product_id"])
    uses = [
        (lines, "order_lines"),
        (reviews, "reviews"),
        (RF.parse_rating_csv(sources.rating_csv_files), "csv_ratings"),
        (RF.parse_rating_json(sources.rating_json_files), "json_ratings"),
    ]
    counted = None
    for df, name in uses:
        c = df.groupBy("product_id").agg(F.count(F.lit(1)).cast("bigint").alias("references")).withColumn(
            "source", F.lit(name)
        )
        counted = c if counted is None else counted.unionByName(c)
    known = distinct_rows(sources.product, "product", []).select("product_id")
    unknown = lookup_join(counted, known, "product_id", "left_anti")
    return unknown.select("source", "product_id", "references")


def header_line_total_mismatch(sources: Sources) -> DataFrame:
    """Orders whose subtotal differs from the sum of their line totals rounded to 4 places."""
    lines = distinct_rows(sources.sales_order_detail, "sales_order_detail", ["sales_order_id", "line_total"])
    totals = lines.groupBy("sales_order_id").agg(F.sum("line_total").cast("decimal(38,6)").alias("lines_total"))
    headers = distinct_rows(sources.sales_order_header, "sales_order_header", ["sub_total"])
    joined = headers.join(totals, "sales_order_id")
    return joined.where(F.col("sub_total") != F.round("lines_total", 4)).select(
        "sales_order_id", "sub_total", "lines_total",
        (F.col("sub_total") - F.col("lines_total")).cast("decimal(38,6)").alias("difference"),
    )


def orders_without_sales_person(sources: Sources) -> DataFrame:
    """Per order year: orders, those without a sales person, those with an unknown one, and their subtotal."""
    orders = distinct_rows(sources.sales_order_header, "sales_order_header", ["order_date", "sales_person_id", "sub_total"])
    people = named_sales_people(sources).select("sales_person_id", F.lit(True).alias("_known"))
    o = lookup_join(orders, people, "sales_person_id", "left")
    unassigned = F.col("sales_person_id").isNull()
    unmatched = F.col("sales_person_id").isNotNull() & F.col("_known").isNull()
    return o.groupBy(F.year("order_date").alias("year")).agg(
        F.count(F.lit(1)).cast("bigint").alias("orders"),
        F.count_if(unassigned).cast("bigint").alias("unassigned"),
        F.count_if(unmatched).cast("bigint").alias("unmatched"),
        F.coalesce(F.sum(F.when(unassigned | unmatched, F.col("sub_total"))), F.lit(0))
        .cast("decimal(38,4)").alias("excluded_sub_total"),
    )


def unresolved_order_lines(resolved_all: DataFrame) -> DataFrame:
    """Each distinct line that does not reach the fact, with the first rule it fails."""
    return resolved_all.where(F.col("reason") != LOADED).select("sales_order_detail_id", "sales_order_id", "reason")


def fact_load_report(resolved_all: DataFrame) -> DataFrame:
    """Lines and units loaded or left out, per reason."""
    return resolved_all.groupBy("reason").agg(
        F.count(F.lit(1)).cast("bigint").alias("lines"),
        F.sum("order_qty").cast("bigint").alias("order_qty"),
    )


def resolved_order_lines(resolved_all: DataFrame) -> DataFrame:
    """Lines that reach the fact, with their keys and line-level measures."""
    return resolved_all.where(F.col("reason") == LOADED).select(
        "sales_order_detail_id", "sales_order_id", "date_key", "product_key", "sales_associate_key", "order_qty",
        F.col("gross_discount").cast("decimal(38,4)").alias("gross_discount"),
        F.col("line_profit").cast("decimal(38,6)").alias("line_profit"),
    )


def associate_lookup_conflicts(dim_sales_associate: DataFrame) -> DataFrame:
    return lookup_conflicts(dim_sales_associate).select(
        "last_name_key", "first_name_key", F.col("sales_year").cast("smallint").alias("sales_year"),
        F.col("associate_rows").cast("bigint").alias("associate_rows"),
    )


def merged_namesake_associates(sources: Sources) -> DataFrame:
    """Names shared by several sales people (ignoring case and trailing blanks), which merge into one associate."""
    named = named_sales_people(sources)
    groups = named.groupBy("last_name_key", "first_name_key").agg(
        F.array_sort(F.collect_set("sales_person_id")).alias("sales_person_ids"),
        F.count_distinct("commission_pct").cast("int").alias("distinct_commissions"),
    )
    return groups.where(F.size("sales_person_ids") >= 2)


def best_selling_product(sources: Sources):
    """The product id on the most distinct order lines; ties go to the smallest id."""
    lines = distinct_rows(sources.sales_order_detail, "sales_order_detail", ["product_id"])
    counts = lines.groupBy("product_id").agg(F.count(F.lit(1)).alias("lines"))
    top = counts.orderBy(F.col("lines").desc(), F.col("product_id").asc()).limit(1).collect()
    return top[0]["product_id"] if top else None


def ratings_for_product(staging: DataFrame, product_id) -> DataFrame:
    return staging.where(F.col("product_id") == F.lit(product_id).cast("bigint")).select("product_id", "rating")


def product_rating_summary(sources: Sources, staging_with_source: DataFrame | None = None) -> DataFrame:
    """Per rated product id: counts by source, extremes, rounded mean and whether the product exists."""
    staged = staging_with_source if staging_with_source is not None else staged_ratings(sources, with_source=True)
    src = F.col("source")
    per = staged.groupBy("product_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("ratings"),
        F.count_if(src == "review").cast("bigint").alias("review_ratings"),
        F.count_if(src == "csv").cast("bigint").alias("csv_ratings"),
        F.count_if(src == "json").cast("bigint").alias("json_ratings"),
        F.min("rating").alias("min_rating"),
        F.max("rating").alias("max_rating"),
        F.sum(X.rating_tenths("rating")).alias("_tenths"),
        F.count("rating").alias("_n"),
    )
    known = distinct_rows(sources.product, "product", []).select("product_id", F.lit(True).alias("_known"))
    out = lookup_join(per, known, "product_id", "left")
    return out.select(
        "product_id", "ratings", "review_ratings", "csv_ratings", "json_ratings", "min_rating", "max_rating",
        X.mean_rating("_tenths", "_n").alias("mean_rating"),
        F.coalesce(F.col("_known"), F.lit(False)).alias("known_product"),
    )


def rating_by_style(sources: Sources, staging: DataFrame) -> DataFrame:
    """Per style label: products, rated products, ratings and the mean rating (each rating weighs the same)."""
    from salesmart.plans.dimensions import rating_stats

    products = distinct_rows(sources.product, "product", ["style"]).select(
        "product_id", X.style_label("style").alias("product_style")
    )
    p = products.join(rating_stats(staging), "product_id", "left")
    agg = p.groupBy("product_style").agg(
        F.count(F.lit(1)).cast("bigint").alias("products"),
        F.count_if(F.col("rating_count") > 0).cast("bigint").alias("rated_products"),
        F.coalesce(F.sum("rating_count"), F.lit(0)).cast("bigint").alias("ratings"),
        F.sum("rating_tenths").alias("_tenths"),
    )
    return agg.select(
        "product_style", "products", "rated_products", "ratings",
        F.when(F.col("ratings") > 0, F.col("_tenths").cast("double") / (F.col("ratings").cast("double") * 10))
        .alias("mean_rating"),
    )


def style_code_mapping(sources: Sources) -> DataFrame:
    """Each distinct raw style code (exact, null included), its label and number of products."""
    products = distinct_rows(sources.product, "product", ["style"])
    per = products.groupBy("style").agg(F.count(F.lit(1)).cast("bigint").alias("products"))
    return per.select("style", X.style_label("style").alias("product_style"), "products")


def approx_order_value_percentiles(sources: Sources, accuracy: int = 10000) -> DataFrame:
    """Approximate subtotal quartiles per order year (rank error about orders/accuracy)."""
    orders = distinct_rows(sources.sales_order_header, "sales_order_header", ["order_date", "sub_total"])
    q = F.percentile_approx("sub_total", [0.25, 0.5, 0.75], accuracy)
    per = orders.groupBy(F.year("order_date").alias("year")).agg(
        F.count(F.lit(1)).cast("bigint").alias("orders"), q.alias("_q")
    )
    return per.select(
        "year", "orders",
        F.col("_q")[0].cast("decimal(19,4)").alias("p25_sub_total"),
        F.col("_q")[1].cast("decimal(19,4)").alias("p50_sub_total"),
        F.col("_q")[2].cast("decimal(19,4)").alias("p75_sub_total"),
    )


SNAPSHOT_COMPARED = [
    "name", "product_number", "color", "size", "product_line", "style", "list_price", "standard_cost",
    "sell_start_date", "sell_end_date",
]


def product_snapshot_changes(sources: Sources) -> DataFrame:
    """New, changed and removed products of each extract against the previous state.

    States are the product master and then each extract by time.  Within one
    product id the states are ordered with a window (a few rows per product):
    the previous state present tells whether a product is new or changed, the
    next one whether it was removed in the following extract.
    """
    cols = ["product_id"] + SNAPSHOT_COMPARED
    times = [r[0] for r in sources.product_snapshot.select("snapshot_at").distinct().orderBy("snapshot_at").collect()]
    if not times:
        return sources.product.sparkSession.createDataFrame(
            [], "product_id bigint, snapshot_at timestamp_ntz, change_type string, changed_columns array<string>"
        )
    index = sources.product.sparkSession.createDataFrame(
        [(t, i + 1) for i, t in enumerate(times)], "snapshot_at timestamp_ntz, _state int"
    )
    base = distinct_rows(sources.product, "product", SNAPSHOT_COMPARED).select(
        *cols, F.lit(0).alias("_state"), F.lit(None).cast("timestamp_ntz").alias("snapshot_at")
    )
    extracts = distinct_rows(sources.product_snapshot, "product_snapshot", SNAPSHOT_COMPARED)
    extracts = lookup_join(extracts, index, "snapshot_at").select(*cols, "_state", "snapshot_at")
    states = base.unionByName(extracts)
    from pyspark.sql import Window

    w = Window.partitionBy("product_id").orderBy("_state")
    prev = {c: F.lag(c).over(w) for c in SNAPSHOT_COMPARED}
    s = states.select(
        *cols, "_state", "snapshot_at",
        F.lag("_state").over(w).alias("_prev_state"),
        F.lead("_state").over(w).alias("_next_state"),
        *[prev[c].alias(f"_prev_{c}") for c in SNAPSHOT_COMPARED],
    )
    diffs = F.filter(
        F.array(*[F.when(~F.col(c).eqNullSafe(F.col(f"_prev_{c}")), F.lit(c)) for c in SNAPSHOT_COMPARED]),
        lambda x: x.isNotNull(),
    )
    present = s.where(F.col("_state") > 0)
    is_new = F.col("_prev_state").isNull() | (F.col("_prev_state") != F.col("_state") - 1)
    new_or_changed = present.select(
        "product_id", "snapshot_at",
        F.when(is_new, F.lit("new")).otherwise(F.lit("changed")).alias("change_type"),
        F.when(is_new, F.array().cast("array<string>")).otherwise(diffs).alias("changed_columns"),
    ).where((F.col("change_type") == "new") | (F.size("changed_columns") > 0))
    last_state = len(times)
    removed = s.where(
        (F.col("_state") < last_state)
        & (F.col("_next_state").isNull() | (F.col("_next_state") != F.col("_state") + 1))
    ).select("product_id", (F.col("_state") + 1).alias("_state"))
    removed = lookup_join(removed, index, "_state").select(
        "product_id", "snapshot_at", F.lit("removed").alias("change_type"),
        F.array().cast("array<string>").alias("changed_columns"),
    )
    return new_or_changed.unionByName(removed)


def product_rating_trend(dated: DataFrame) -> DataFrame:
    """Per product id and year of rating: ratings, the rounded mean, and the move from the previous rated year.

    Ratings collapse to one row per product and year with a partial aggregate
    before the shuffle, so a product drawing a large share of ratings costs one
    row per task; the year-over-year window then sees one row per rated year.
    """
    per = dated.groupBy("product_id", F.year("rated_at").alias("rating_year")).agg(
        F.count(F.lit(1)).cast("bigint").alias("ratings"),
        F.sum(X.rating_tenths("rating")).alias("_tenths"),
        F.count("rating").alias("_n"),
    )
    per = per.select("product_id", "rating_year", "ratings", X.mean_rating("_tenths", "_n").alias("mean_rating"))
    w = Window.partitionBy("product_id").orderBy("rating_year")
    prev = F.lag("mean_rating").over(w)
    out = per.select("*", F.lag("rating_year").over(w).alias("previous_rating_year"), prev.alias("previous_mean_rating"))
    change = (F.col("mean_rating") - F.col("previous_mean_rating")).cast("decimal(5,2)")
    return out.select(
        "product_id", "rating_year", "ratings", "mean_rating", "previous_rating_year", "previous_mean_rating",
        change.alias("change_in_rating"), X.trend(change).alias("trend"),
    )
