"""Ready-to-run jobs: one function per warehouse load, check, report and analysis.

Every job takes a ``SparkSession`` and the directory holding the source
extracts as ``{name}.parquet`` and returns a DataFrame.  Jobs that load or
publish write into a fresh run directory below ``spark.checkpoint.dir`` and
return the tables read back from storage.  Jobs that depend on the calendar or
the load time take them as ``params``; the standard load has the calendar
2019-01-01 to 2024-12-31 and the load time 2025-01-01 00:00:00.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.functions import expressions as X
from salesmart.operators import history as H
from salesmart.operators import quality as Q
from salesmart.operators.storage import materialize, new_run_dir
from salesmart.params import LoadParams
from salesmart.plans import analytics as A
from salesmart.plans import audit, baskets, customers, demand, dimension_history, fact_layout, levels, periods, product_history, product_versions, releases, reviews
from salesmart.plans import reports as R
from salesmart.plans import schema as S
from salesmart.plans import warehouse as W
from salesmart.plans.dimensions import associate_bonuses, associate_year_totals
from salesmart.plans.facts import loadable_lines, resolve_lines, tasks_for_lines
from salesmart.sources import rating_files as RF
from salesmart.sources.rating_folders import load_folder
from salesmart.sources.staging import dated_ratings, staged_ratings
from salesmart.sources.tables import Sources, read_table

PARAMS = LoadParams()
#: Dimensions loaded alone are published here: their keys may differ from those that the published fact refers to.
DIMENSIONS = "salesmart_dimensions"
FIRST_LOAD_CUTOFF = dt.datetime(2024, 7, 1)
SNAPSHOT_READ_AT = dt.datetime(2025, 5, 15)
MARGIN_LO, MARGIN_HI = 20, 30
#: Periods that are loaded one after the other; the last one is a correction.
PERIODS = (
    (dt.date(2019, 1, 1), dt.date(2020, 12, 31)), (dt.date(2021, 1, 1), dt.date(2022, 12, 31)),
    (dt.date(2023, 1, 1), dt.date(2024, 12, 31)), (dt.date(2022, 1, 1), dt.date(2022, 12, 31)),
)
FORECAST_START = dt.date(2024, 7, 1)


def _sources(spark: SparkSession, data_dir: str) -> Sources:
    return Sources.from_dir(spark, data_dir)


def _dims(spark: SparkSession, data_dir: str, gate: bool = True, ratings: bool = True, params: LoadParams = PARAMS) -> tuple[Sources, W.Build]:
    src = _sources(spark, data_dir)
    return src, W.build_dimensions(spark, src, params, gate=gate, ratings=ratings)


def _full(spark: SparkSession, data_dir: str, keep_unassigned: bool = False, gate: bool = True, params: LoadParams = PARAMS):
    src = _sources(spark, data_dir)
    return src, W.build_warehouse(spark, src, params, keep_unassigned=keep_unassigned, gate=gate)


# ---------------------------------------------------------------- loads


def stage_product_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the staging table with every rating; write the CSV and JSON rejects beside it."""
    src = _sources(spark, data_dir)
    build = W.Build(new_run_dir(spark, "staging"))
    W.build_staging(build, src)
    W.write_rejects(build, src)
    W.gate_wide(build, "stg_product_rating")
    W.publish(spark, build.paths)
    return W.published(spark, "stg_product_rating")


def ingest_rating_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    return RF.parse_rating_csv(_sources(spark, data_dir).rating_csv_files)


def ingest_rating_json(spark: SparkSession, data_dir: str) -> DataFrame:
    return RF.parse_rating_json(_sources(spark, data_dir).rating_json_files)


def rating_csv_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """The malformed CSV data lines, written to an error output and read back."""
    rejects = RF.rating_csv_rejects(_sources(spark, data_dir).rating_csv_files)
    return materialize(rejects, f"{new_run_dir(spark, 'rejects')}/rating_csv_rejects")


def rating_json_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    rejects = RF.rating_json_rejects(_sources(spark, data_dir).rating_json_files)
    return materialize(rejects, f"{new_run_dir(spark, 'rejects')}/rating_json_rejects")


def load_dim_date(spark: SparkSession, data_dir: str, params: LoadParams = PARAMS) -> DataFrame:
    """The fiscal calendar for the load's date range, checked and published."""
    build = W.Build(new_run_dir(spark, "dim_date"))
    W.build_dim_date_table(build, spark, params)
    W.checked_publish(spark, build, database=DIMENSIONS)
    return W.published(spark, "dim_date", database=DIMENSIONS)


def load_dim_product(spark: SparkSession, data_dir: str, params: LoadParams = PARAMS) -> DataFrame:
    src = _sources(spark, data_dir)
    build = W.Build(new_run_dir(spark, "dim_product"))
    staging = W.build_staging(build, src)
    W.write_rejects(build, src)
    W.build_dim_product_table(build, src, staging, params)
    W.checked_publish(spark, build, database=DIMENSIONS)
    return W.published(spark, "dim_product", database=DIMENSIONS)


def load_dim_sales_associate(spark: SparkSession, data_dir: str, params: LoadParams = PARAMS) -> DataFrame:
    src = _sources(spark, data_dir)
    build = W.Build(new_run_dir(spark, "dim_sales_associate"))
    W.build_dim_sales_associate_table(build, src, params)
    W.checked_publish(spark, build, database=DIMENSIONS)
    return W.published(spark, "dim_sales_associate", database=DIMENSIONS)


def load_fact_sale(spark: SparkSession, data_dir: str, params: LoadParams = PARAMS) -> DataFrame:
    """The sales fact with its dimensions; rejected ratings and the number of lines left out, by reason, lie beside it."""
    src, build = _dims(spark, data_dir, params=params)
    W.write_rejects(build, src)
    lines = resolve_lines(src, build["dim_date"], build["dim_product"], build["dim_sales_associate"], all_lines=True)
    lines = materialize(lines, f"{build.run_dir}/_resolved_lines")  # the fact and the report both read them
    W.build_fact_table(build, src, lines=lines)
    build.paths["fact_load_report"] = f"{build.run_dir}/fact_load_report"
    materialize(R.fact_load_report(lines), build.paths["fact_load_report"])
    W.checked_publish(spark, build)
    return W.published(spark, "fact_sale")


def load_fact_sale_with_unassigned(spark: SparkSession, data_dir: str, params: LoadParams = PARAMS) -> DataFrame:
    """The fact keeping lines without a resolvable associate, under a null associate key."""
    _, build = _full(spark, data_dir, keep_unassigned=True, params=params)
    W.checked_publish(spark, build, database="salesmart_unassigned")
    return W.published(spark, "fact_sale", database="salesmart_unassigned")


def backfill_fact_by_date_range(spark: SparkSession, data_dir: str, runs: tuple = PERIODS, params: LoadParams = PARAMS) -> DataFrame:
    """The sales fact loaded one range of dates (first and last day) per run; a later run replaces the dates it shares with earlier ones."""
    src = _sources(spark, data_dir)
    periods.start_fact(spark, src, params)
    for start, end in runs:
        periods.load_period(spark, src, start, end)
    return periods.published_fact(spark)


def load_rating_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Ratings of all CSV and JSON files below ``folder``, an absolute path; rejects are published beside them."""
    run = new_run_dir(spark, "rating_folder")
    load_folder(spark, folder, run)
    W.publish(spark, {name: f"{run}/{name}" for name in ("ratings", "csv_rejects", "json_rejected_files")}, database="salesmart_rating_folder")
    return W.published(spark, "ratings", database="salesmart_rating_folder")


def warehouse_load_audit(spark: SparkSession, data_dir: str, params: LoadParams = PARAMS) -> DataFrame:
    """Rows per source table and outcome of a load; rejected rows and malformed rating lines replace those of the last audit."""
    src, build = _dims(spark, data_dir, ratings=False, params=params)
    lines = resolve_lines(src, build["dim_date"], build["dim_product"], build["dim_sales_associate"], all_lines=True, allow_conflicts=True)
    audit.audit_load(spark, src, lines, build.run_dir)
    W.write_rejects(build, src)
    names = ("load_audit", "load_rejects", "rating_csv_rejects", "rating_json_rejected_files")
    W.publish(spark, {name: f"{build.run_dir}/{name}" for name in names}, database="salesmart_audit")
    return W.published(spark, "load_audit", database="salesmart_audit")


def publish_fact_for_lookups(spark: SparkSession, data_dir: str, parts: int = 64, params: LoadParams = PARAMS) -> DataFrame:
    """The sales fact stored in at most ``parts`` parts, so that a lookup of a date, product or associate reads few of them."""
    fact = load_fact_sale(spark, data_dir, params)
    W.publish(spark, fact_layout.store_for_lookups(fact, new_run_dir(spark, "lookups"), parts), fact_layout.DATABASE)
    return fact_layout.stored_fact(spark)


def sales_performance_by_level(spark: SparkSession, data_dir: str, params: LoadParams = PARAMS) -> DataFrame:
    """Sales totals at every level of date, product and associate, over lines with and without an associate."""
    src, b = _dims(spark, data_dir, ratings=False, params=params)
    fact = W.fact_rows(b, src, keep_unassigned=True)
    path = f"{b.run_dir}/sales_by_level"
    levels.store_totals(fact, b["dim_date"], b["dim_product"], b["dim_sales_associate"], path, tasks_for_lines(src))
    W.publish(spark, {"sales_by_level": path}, database="salesmart_levels")
    return W.published(spark, "sales_by_level", database="salesmart_levels").select(*levels.LEVELS, *levels.FINEST, "order_qty", "gross_discount", "profit_margin")


def star_join(spark: SparkSession, data_dir: str, params: LoadParams = PARAMS) -> DataFrame:
    _, b = _full(spark, data_dir, params=params)
    return A.star_join(b["fact_sale"], b["dim_date"], b["dim_product"], b["dim_sales_associate"])


def warehouse_refresh(spark: SparkSession, data_dir: str, params: LoadParams = PARAMS) -> DataFrame:
    report, _location = W.refresh(spark, _sources(spark, data_dir), params)
    return report


def compare_warehouse_releases(spark: SparkSession, data_dir: str, cutoff: dt.datetime = FIRST_LOAD_CUTOFF, params: LoadParams = PARAMS) -> DataFrame:
    """Rows by table and change between the warehouse of what was delivered before ``cutoff`` and that of all rows.

    The rows themselves, with old and new values, are published in the database ``salesmart_changes``.
    """
    src = _sources(spark, data_dir)
    with ThreadPoolExecutor(2) as pool:  # each load has steps with few tasks, which leave room for the other load
        old, new = pool.map(lambda rows: W.build_warehouse(spark, rows, params), (src.delivered_before(X.ts_lit(cutoff)), src))
    out = new_run_dir(spark, "changes")
    counts = releases.compare_releases(spark, old.paths, new.paths, out)
    W.publish(spark, {name: f"{out}/{name}" for name in releases.MATCHED_BY}, database="salesmart_changes")
    return counts


def create_warehouse_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    return W.create_tables(spark, database="salesmart_empty")


# ---------------------------------------------------------------- checks


def check_primary_keys(spark: SparkSession, data_dir: str, params: LoadParams = PARAMS) -> DataFrame:
    _, build = _full(spark, data_dir, gate=False, params=params)
    return W.key_report(build)


def check_fact_foreign_keys(spark: SparkSession, data_dir: str, params: LoadParams = PARAMS) -> DataFrame:
    _, build = _full(spark, data_dir, gate=False, params=params)
    return W.foreign_key_report(build)


def check_type_widths(spark: SparkSession, data_dir: str, params: LoadParams = PARAMS) -> DataFrame:
    """Width violations of text and smallint columns, counted before narrowing."""
    _, build = _full(spark, data_dir, gate=False, params=params)
    parts = []
    for name in ("dim_product", "dim_sales_associate", "fact_sale"):
        spec = S.BY_NAME[name]
        report = Q.check_rules(build.wide[name], name, Q.width_rules(spec.widths))
        limits = spark.createDataFrame(
            [(name, c, 32767 if w == "smallint" else int(w)) for c, w in spec.widths.items()],
            "table_name string, column_name string, limit int",
        )
        parts.append(report.join(limits, ["table_name", "column_name"]).select(
            "table_name", "column_name", "limit", "violations"
        ))
    return W._union(parts)


DIMENSION_RULES = [
    "month_range", "quarter_range", "fiscal_quarter_range", "year_not_before_fiscal_year",
    "days_on_market_non_negative", "rating_range", "style_domain", "product_dates_ordered",
    "associate_dates_ordered",
]


def check_dimension_rules(spark: SparkSession, data_dir: str, params: LoadParams = PARAMS) -> DataFrame:
    _, build = _dims(spark, data_dir, gate=False, params=params)
    parts = [W.check_wide(build, n) for n in ("dim_date", "dim_product", "dim_sales_associate")]
    report = W._union(parts)
    return report.where(F.col("rule").isin(*DIMENSION_RULES)).select("rule", "violations")


def warehouse_quality_report(spark: SparkSession, data_dir: str, params: LoadParams = PARAMS) -> DataFrame:
    _, build = _full(spark, data_dir, gate=False, params=params)
    return W.quality_report(build)


def publish_column_comments(spark: SparkSession, data_dir: str, params: LoadParams = PARAMS) -> DataFrame:
    """Publish the product dimension and read its column descriptions back from storage."""
    published = load_dim_product(spark, data_dir, params=params)
    rows = [("dim_product", f.name, f.metadata["comment"]) for f in published.schema.fields if "comment" in f.metadata]
    return spark.createDataFrame(rows, "table_name string, column_name string, comment string")


# ---------------------------------------------------------------- history


def scd2_apply_product(spark: SparkSession, data_dir: str, params: LoadParams = PARAMS) -> DataFrame:
    """The product dimension is loaded and published, then later extracts of the product master are merged into it."""
    src = _sources(spark, data_dir)
    dimension_history.start_products(spark, src, params)
    return dimension_history.merge_product_extracts(spark, src.product_snapshot)


def scd2_product_as_of(spark: SparkSession, data_dir: str, params: LoadParams = PARAMS) -> DataFrame:
    return H.as_of(scd2_apply_product(spark, data_dir, params=params), SNAPSHOT_READ_AT)


def product_history_late_extracts(spark: SparkSession, data_dir: str, params: LoadParams = PARAMS) -> DataFrame:
    """The stored product history after one run per extract: the current master, later ones, then archived ones that come late.

    The first of the later extracts is delivered twice.
    """
    product_history.start_history(spark)
    product_history.apply_extract(spark, _sources(spark, data_dir).product, params.as_of)
    dated = {name: read_table(spark, f"{data_dir.rstrip('/')}/{name}.parquet", name) for name in ("product_snapshot", "product_archive")}
    times = {name: [r[0] for r in df.select("snapshot_at").distinct().orderBy("snapshot_at").collect()] for name, df in dated.items()}
    runs = [(name, at) for name in dated for at in times[name]] + [("product_snapshot", at) for at in times["product_snapshot"][:1]]
    for name, at in runs:
        product_history.apply_extract(spark, dated[name].where(F.col("snapshot_at") == X.ts_lit(at)), at)
    return product_history.stored_history(spark)


def scd2_apply_sales_associate(spark: SparkSession, data_dir: str, params: LoadParams = PARAMS) -> DataFrame:
    """First load over orders modified before 2024-07-01, then a reload over all orders is merged into what is published."""
    src = _sources(spark, data_dir)
    dimension_history.start_associates(spark, src.modified_before(X.ts_lit(FIRST_LOAD_CUTOFF)), FIRST_LOAD_CUTOFF)
    return dimension_history.merge_associates(spark, src, params.as_of)


# ---------------------------------------------------------------- analyses


def _analysis(spark: SparkSession, data_dir: str, ratings: bool = False, params: LoadParams = PARAMS):
    src, build = _dims(spark, data_dir, ratings=ratings, params=params)
    return build, W.fact_rows(build, src)


def sales_by_fiscal_quarter_and_style(spark: SparkSession, data_dir: str, params: LoadParams = PARAMS) -> DataFrame:
    b, fact = _analysis(spark, data_dir, params=params)
    return A.sales_by_fiscal_quarter_and_style(fact, b["dim_date"], b["dim_product"])


def sales_by_calendar_month(spark: SparkSession, data_dir: str, params: LoadParams = PARAMS) -> DataFrame:
    b, fact = _analysis(spark, data_dir, params=params)
    return A.sales_by_calendar_month(fact, b["dim_date"])


def sales_by_strategy_cycle(spark: SparkSession, data_dir: str, params: LoadParams = PARAMS) -> DataFrame:
    b, fact = _analysis(spark, data_dir, params=params)
    return A.sales_by_strategy_cycle(fact, b["dim_date"], b["dim_product"])


def daily_sales(spark: SparkSession, data_dir: str, params: LoadParams = PARAMS) -> DataFrame:
    b, fact = _analysis(spark, data_dir, params=params)
    return A.daily_sales(fact, b["dim_date"])


def monthly_product_sales(spark: SparkSession, data_dir: str, params: LoadParams = PARAMS) -> DataFrame:
    b, fact = _analysis(spark, data_dir, params=params)
    return A.monthly_product_sales(fact, b["dim_date"])


def sales_by_associate_fiscal_year(spark: SparkSession, data_dir: str, params: LoadParams = PARAMS) -> DataFrame:
    b, fact = _analysis(spark, data_dir, params=params)
    return A.sales_by_associate_fiscal_year(fact, b["dim_date"], b["dim_sales_associate"])


def sales_by_associate_year(spark: SparkSession, data_dir: str, params: LoadParams = PARAMS) -> DataFrame:
    b, fact = _analysis(spark, data_dir, params=params)
    return A.sales_by_associate_year(fact, b["dim_sales_associate"])


def product_profitability(spark: SparkSession, data_dir: str, params: LoadParams = PARAMS) -> DataFrame:
    b, fact = _analysis(spark, data_dir, ratings=True, params=params)
    return A.product_profitability(fact, b["dim_product"])


def top_products_by_profit(spark: SparkSession, data_dir: str, params: LoadParams = PARAMS) -> DataFrame:
    b, fact = _analysis(spark, data_dir, params=params)
    fact = materialize(fact, f"{b.run_dir}/fact_rows")  # read for the tenth value and again for the products
    return A.top_products_by_profit(fact, b["dim_product"], 10)


def products_never_sold(spark: SparkSession, data_dir: str, params: LoadParams = PARAMS) -> DataFrame:
    b, fact = _analysis(spark, data_dir, params=params)
    return A.products_never_sold(fact, b["dim_product"])


def fiscal_year_style_growth(spark: SparkSession, data_dir: str, params: LoadParams = PARAMS) -> DataFrame:
    b, fact = _analysis(spark, data_dir, params=params)
    return A.fiscal_year_style_growth(fact, b["dim_date"], b["dim_product"])


def reseller_vs_online_sales(spark: SparkSession, data_dir: str, params: LoadParams = PARAMS) -> DataFrame:
    """Sales per calendar year split into online orders and orders placed through sales people.

    Counts every line that could be loaded with or without a sales associate, as online orders seldom have one.
    """
    src, b = _dims(spark, data_dir, ratings=False, params=params)
    lines = resolve_lines(
        src, b["dim_date"], b["dim_product"], b["dim_sales_associate"],
        order_columns=("order_date", "online_order_flag"),
    )
    return A.sales_by_order_channel(loadable_lines(lines, keep_unassigned=True))


def sales_by_product_version(spark: SparkSession, data_dir: str, params: LoadParams = PARAMS) -> DataFrame:
    """Sales per product version, with versions from the archived extracts of the product master."""
    src = _sources(spark, data_dir)
    archive = read_table(spark, f"{data_dir.rstrip('/')}/product_archive.parquet", "product_archive")
    return product_versions.sales_by_product_version(src, product_versions.product_versions(src.product, archive, params.as_of), params)


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    return baskets.products_bought_together(_sources(spark, data_dir), new_run_dir(spark, "baskets"))


def forecast_product_demand(spark: SparkSession, data_dir: str, start: dt.date = FORECAST_START) -> DataFrame:
    """Monthly quantity per product for the half-year from ``start``, from the orders before it."""
    return demand.forecast_demand(_sources(spark, data_dir), start, new_run_dir(spark, "demand"))


def active_customers_by_product(spark: SparkSession, data_dir: str, params: LoadParams = PARAMS) -> DataFrame:
    """Distinct customers per product in the last twelve months, for each month of the calendar with twelve months behind it."""
    summaries = materialize(customers.daily_customers(_sources(spark, data_dir)), f"{new_run_dir(spark, 'customers')}/daily_customers")
    return customers.customers_by_month(summaries, params.start, params.end)


def customer_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.customer_retention(_sources(spark, data_dir))


def sales_by_region_and_segment(spark: SparkSession, data_dir: str, params: LoadParams = PARAMS) -> DataFrame:
    accounts, territories = (read_table(spark, f"{data_dir.rstrip('/')}/{name}.parquet", name) for name in ("sales_customer", "sales_territory"))
    return customers.sales_by_region_and_segment(_sources(spark, data_dir), accounts, territories, params)


def _associates(spark: SparkSession, data_dir: str, params: LoadParams = PARAMS) -> DataFrame:
    src = _sources(spark, data_dir)
    build = W.Build(new_run_dir(spark, "dim_sales_associate"))
    return W.build_dim_sales_associate_table(build, src, params)


def associate_commission_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Commission owed per associate and year (rate times yearly order sales), beside the bonus."""
    src = _sources(spark, data_dir)
    return A.associate_commissions(associate_year_totals(src), associate_bonuses(src))


def top_associates_per_year(spark: SparkSession, data_dir: str, params: LoadParams = PARAMS) -> DataFrame:
    return A.top_associates_per_year(_associates(spark, data_dir, params=params), 3)


def associate_trend_counts(spark: SparkSession, data_dir: str, params: LoadParams = PARAMS) -> DataFrame:
    return A.associate_trend_counts(_associates(spark, data_dir, params=params))


def associate_lookup_conflicts(spark: SparkSession, data_dir: str, params: LoadParams = PARAMS) -> DataFrame:
    return R.associate_lookup_conflicts(_associates(spark, data_dir, params=params))


def products_in_margin_range(spark: SparkSession, data_dir: str, params: LoadParams = PARAMS) -> DataFrame:
    """Margin lookup on the published product dimension, stored ordered by margin."""
    return A.products_in_margin_range(load_dim_product(spark, data_dir, params=params), MARGIN_LO, MARGIN_HI)


# ---------------------------------------------------------------- reports


def rating_file_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.rating_file_report(_sources(spark, data_dir))


def late_change_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.late_change_report(_sources(spark, data_dir))


def source_repeated_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.source_repeated_rows(_sources(spark, data_dir))


def orphan_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.orphan_order_lines(_sources(spark, data_dir))


def unknown_product_references(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.unknown_product_references(_sources(spark, data_dir))


def header_line_total_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.header_line_total_mismatch(_sources(spark, data_dir))


def orders_without_sales_person(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.orders_without_sales_person(_sources(spark, data_dir))


def _resolved_all(spark: SparkSession, data_dir: str, allow_conflicts: bool = False, params: LoadParams = PARAMS) -> DataFrame:
    src, b = _dims(spark, data_dir, ratings=False, params=params)
    return resolve_lines(
        src, b["dim_date"], b["dim_product"], b["dim_sales_associate"], all_lines=True, allow_conflicts=allow_conflicts
    )


def unresolved_order_lines(spark: SparkSession, data_dir: str, params: LoadParams = PARAMS) -> DataFrame:
    return R.unresolved_order_lines(_resolved_all(spark, data_dir, allow_conflicts=True, params=params))


def fact_load_report(spark: SparkSession, data_dir: str, params: LoadParams = PARAMS) -> DataFrame:
    return R.fact_load_report(_resolved_all(spark, data_dir, allow_conflicts=True, params=params))


def resolved_order_lines(spark: SparkSession, data_dir: str, params: LoadParams = PARAMS) -> DataFrame:
    return R.resolved_order_lines(_resolved_all(spark, data_dir, params=params))


def merged_namesake_associates(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.merged_namesake_associates(_sources(spark, data_dir))


def ratings_for_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every staged rating of the product on the most order lines."""
    src = _sources(spark, data_dir)
    return R.ratings_for_product(staged_ratings(src), R.best_selling_product(src))


def product_rating_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.product_rating_summary(_sources(spark, data_dir))


def product_rating_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean rating per product and year over reviews and delivered rating files, with its yearly move."""
    return R.product_rating_trend(dated_ratings(_sources(spark, data_dir)))


def rating_by_style(spark: SparkSession, data_dir: str) -> DataFrame:
    src = _sources(spark, data_dir)
    return R.rating_by_style(src, staged_ratings(src))


def review_words_by_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    return reviews.review_words_by_rating(_sources(spark, data_dir))


def style_code_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.style_code_mapping(_sources(spark, data_dir))


def approx_order_value_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.approx_order_value_percentiles(_sources(spark, data_dir))


def product_snapshot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.product_snapshot_changes(_sources(spark, data_dir))


def incremental_fact_merge(spark: SparkSession, data_dir: str, params: LoadParams = PARAMS) -> DataFrame:
    """Fact loaded from rows modified before 2024-07-01, then merged with every later row."""
    from salesmart.plans.incremental import load_and_merge

    return load_and_merge(spark, _sources(spark, data_dir), FIRST_LOAD_CUTOFF, params)
