"""Building, checking and publishing the warehouse.

A build writes every table of one run into a fresh run directory below the
shared root.  Rules that need values before narrowing (widths) and all
single-table rules are counted on the wide rows; keys and foreign keys are
counted on the written tables.  Only when every rule of every table passes
are the catalog views repointed to the new files, so readers keep seeing the
previous tables until the whole run is good, and a failed or interrupted run
changes nothing they can see.  Keys depend only on the data, so a rerun
publishes exactly what one uninterrupted run would.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.functions import expressions as X
from salesmart.operators import quality as Q
from salesmart.operators.keys import assign_consecutive_keys
from salesmart.operators.storage import materialize, new_run_dir
from salesmart.params import LoadParams
from salesmart.plans import schema as S
from salesmart.plans.dimensions import (
    ASSOCIATE_ORDER,
    associate_dimension_rows,
    build_dim_date,
    product_dimension_rows,
)
from salesmart.plans.facts import (
    fact_order,
    fact_rollup,
    loadable_lines,
    resolve_lines,
    tasks_for_lines,
)
from salesmart.sources.rating_files import rating_csv_rejects, rating_json_rejects
from salesmart.sources.staging import staged_ratings
from salesmart.sources.tables import Sources

DATABASE = "salesmart"


# ---------------------------------------------------------------- rules per table


def dim_date_rules() -> list:
    return Q.not_null_rules(S.DIM_DATE.required) + [
        Q.range_rule("month_range", "month", F.col("month").between(1, 12)),
        Q.range_rule("quarter_range", "quarter", F.col("quarter").between(1, 4)),
        Q.range_rule("fiscal_quarter_range", "quarter_fiscal_year", F.col("quarter_fiscal_year").between(1, 4)),
        Q.range_rule("year_not_before_fiscal_year", "year", F.col("year") >= F.col("fiscal_year")),
    ]


def dim_product_rules() -> list:
    return (
        Q.not_null_rules(S.DIM_PRODUCT.required)
        + [
            Q.range_rule("days_on_market_non_negative", "days_on_the_market", F.col("days_on_the_market") >= 0),
            Q.range_rule("rating_range", "average_rating", F.col("average_rating").between(0, 5)),
            Q.range_rule("style_domain", "product_style", F.col("product_style").isin(*X.STYLE_DOMAIN)),
            Q.range_rule("product_dates_ordered", "expiration_date", F.col("expiration_date") > F.col("effective_date")),
        ]
        + Q.width_rules(S.DIM_PRODUCT.widths)
    )


def dim_sales_associate_rules() -> list:
    return (
        Q.not_null_rules(S.DIM_SALES_ASSOCIATE.required)
        + [
            Q.range_rule(
                "associate_dates_ordered", "expiration_date", F.col("expiration_date") > F.col("effective_date")
            )
        ]
        + Q.width_rules(S.DIM_SALES_ASSOCIATE.widths)
    )


def fact_sale_rules() -> list:
    return Q.not_null_rules(S.FACT_SALE.required) + Q.width_rules(S.FACT_SALE.widths)


def staging_rules() -> list:
    return Q.not_null_rules(S.STG_PRODUCT_RATING.required)


RULES = {
    "stg_product_rating": staging_rules,
    "dim_date": dim_date_rules,
    "dim_product": dim_product_rules,
    "dim_sales_associate": dim_sales_associate_rules,
    "fact_sale": fact_sale_rules,
}


# ---------------------------------------------------------------- build


@dataclass
class Build:
    """Tables of one run: ``wide`` rows before narrowing, ``tables`` as written."""

    run_dir: str
    wide: dict = field(default_factory=dict)
    tables: dict = field(default_factory=dict)
    paths: dict = field(default_factory=dict)
    checked: set = field(default_factory=set)

    def __getitem__(self, name: str) -> DataFrame:
        return self.tables[name]


def _write(build: Build, name: str, df: DataFrame, cluster_by: str | None = None, strict: bool = True) -> DataFrame:
    path = f"{build.run_dir}/{name}"
    out = S.conform(df, S.BY_NAME[name], strict) if name in S.BY_NAME else df
    if cluster_by is not None:
        out = out.repartitionByRange(cluster_by).sortWithinPartitions(cluster_by)
    table = materialize(out, path)
    build.wide.setdefault(name, df)
    build.tables[name] = table
    build.paths[name] = path
    return table


def check_wide(build: Build, name: str) -> DataFrame:
    return Q.check_rules(build.wide[name], name, RULES[name]())


def gate_wide(build: Build, name: str) -> None:
    """Enforce a table's single-table rules before it is written, and remember that they passed."""
    Q.require_clean(check_wide(build, name))
    build.checked.add(name)


def build_staging(build: Build, sources: Sources) -> DataFrame:
    table = _write(build, "stg_product_rating", staged_ratings(sources))
    build.wide["stg_product_rating"] = table
    return table


def write_rejects(build: Build, sources: Sources) -> None:
    """Keep what the staging refused: malformed CSV lines and the names of malformed JSON files."""
    _write(build, "rating_csv_rejects", rating_csv_rejects(sources.rating_csv_files))
    _write(build, "rating_json_rejected_files",
           rating_json_rejects(sources.rating_json_files).select("file_name").distinct())


def build_dim_date_table(build: Build, spark: SparkSession, params: LoadParams) -> DataFrame:
    rows = build_dim_date(spark, params.start, params.end, params.fiscal_start_month, params.cycle_years)
    table = _write(build, "dim_date", rows)
    build.wide["dim_date"] = table
    return table


def keyed_dim_product(build: Build, sources: Sources, ratings: DataFrame, params: LoadParams) -> DataFrame:
    rows = product_dimension_rows(sources, ratings, params.as_of)
    return assign_consecutive_keys(rows, ["product_number"], "product_key", f"{build.run_dir}/_keys/dim_product")


def build_dim_product_table(build: Build, sources: Sources, ratings: DataFrame, params: LoadParams,
                            gate: bool = True) -> DataFrame:
    """The product dimension, stored range-ordered by profit margin for margin lookups."""
    keyed = keyed_dim_product(build, sources, ratings, params)
    build.wide["dim_product"] = keyed
    if gate:
        gate_wide(build, "dim_product")
    return _write(build, "dim_product", keyed, cluster_by="profit_margin")


def keyed_dim_sales_associate(build: Build, sources: Sources, params: LoadParams) -> DataFrame:
    rows = associate_dimension_rows(sources, params.as_of)
    return assign_consecutive_keys(
        rows, ASSOCIATE_ORDER, "sales_associate_key", f"{build.run_dir}/_keys/dim_sales_associate"
    )


def build_dim_sales_associate_table(build: Build, sources: Sources, params: LoadParams, gate: bool = True) -> DataFrame:
    keyed = keyed_dim_sales_associate(build, sources, params)
    build.wide["dim_sales_associate"] = keyed
    if gate:
        gate_wide(build, "dim_sales_associate")
    return _write(build, "dim_sales_associate", keyed)


def keyed_fact(build: Build, sources: Sources, keep_unassigned: bool = False, name: str = "fact_sale", lines: DataFrame | None = None) -> DataFrame:
    """The fact's rows with ``sale_id``, from ``lines`` if they are resolved already."""
    if lines is None:
        lines = resolve_lines(sources, build["dim_date"], build["dim_product"], build["dim_sales_associate"])
    tasks = tasks_for_lines(sources)
    rolled = fact_rollup(loadable_lines(lines, keep_unassigned), tasks)
    return assign_consecutive_keys(rolled, fact_order(keep_unassigned), "sale_id", f"{build.run_dir}/_keys/{name}", partitions=tasks)


def build_fact_table(build: Build, sources: Sources, keep_unassigned: bool = False, gate: bool = True, lines: DataFrame | None = None) -> DataFrame:
    keyed = keyed_fact(build, sources, keep_unassigned, lines=lines)
    build.wide["fact_sale"] = keyed
    if gate:
        gate_wide(build, "fact_sale")
    return _write(build, "fact_sale", keyed, strict=gate)


def build_dimensions(spark: SparkSession, sources: Sources, params: LoadParams = LoadParams(),
                     run_dir: str | None = None, gate: bool = True, ratings: bool = True) -> Build:
    """Stage ratings and build the three dimensions into one run directory.

    Without ``ratings`` no rating source is read and the average ratings mean nothing: enough for analyses of sales.
    """
    build = Build(run_dir or new_run_dir(spark, "warehouse"))
    if ratings:
        staging = build_staging(build, sources)
        if gate:
            gate_wide(build, "stg_product_rating")
    else:
        staging = spark.createDataFrame([], "product_id bigint, rating decimal(2,1)")
    build_dim_date_table(build, spark, params)
    build_dim_product_table(build, sources, staging, params, gate)
    build_dim_sales_associate_table(build, sources, params, gate)
    return build


def fact_rows(build: Build, sources: Sources, keep_unassigned: bool = False) -> DataFrame:
    """The fact's rows (keys and measures, no ``sale_id``) from a build's dimensions, unmaterialised.

    Analyses that only aggregate fact rows read this directly and skip the
    key assignment and the write of the fact.
    """
    resolved = resolve_lines(sources, build["dim_date"], build["dim_product"], build["dim_sales_associate"])
    rolled = fact_rollup(loadable_lines(resolved, keep_unassigned), tasks_for_lines(sources))
    return rolled.select(
        F.col("order_qty").cast("smallint").alias("order_qty"), "gross_discount", "profit_margin",
        "date_key", "product_key", "sales_associate_key",
    )


def build_warehouse(
    spark: SparkSession,
    sources: Sources,
    params: LoadParams = LoadParams(),
    run_dir: str | None = None,
    keep_unassigned: bool = False,
    gate: bool = True,
) -> Build:
    """Stage ratings, build the dimensions, then the fact, each written into one run directory.

    With ``gate`` each table's single-table rules are enforced before it is
    written, so a value that would not fit its declared type stops the run.
    """
    build = build_dimensions(spark, sources, params, run_dir, gate)
    build_fact_table(build, sources, keep_unassigned, gate)
    return build


# ---------------------------------------------------------------- checks over a build


def key_report(build: Build) -> DataFrame:
    """Primary-key counts of the keyed tables: rows, null keys, duplicate keys."""
    parts = [
        Q.check_primary_key(build[name], name, list(S.BY_NAME[name].key))
        for name in ("dim_date", "dim_product", "dim_sales_associate", "fact_sale")
        if name in build.tables
    ]
    return _union(parts)


def foreign_key_report(build: Build) -> DataFrame:
    fact = build["fact_sale"]
    return _union(
        [
            Q.check_foreign_key(fact, build["dim_date"], "date_key"),
            Q.check_foreign_key(fact, build["dim_product"], "product_key"),
            Q.check_foreign_key(fact, build["dim_sales_associate"], "sales_associate_key"),
        ]
    )


def quality_report(build: Build, skip_checked: bool = False) -> DataFrame:
    """Every rule over every table of the build, as (table_name, rule, column_name, violations).

    With ``skip_checked`` the single-table rules of tables already gated
    during the build are not counted again, which saves a scan of each.
    """
    parts = [
        check_wide(build, name) for name in RULES
        if name in build.wide and not (skip_checked and name in build.checked)
    ]
    for name in ("dim_date", "dim_product", "dim_sales_associate", "fact_sale"):
        if name in build.tables:
            parts.append(Q.primary_key_report(build[name], name, list(S.BY_NAME[name].key)))
    if "dim_product" in build.tables:
        parts.append(Q.primary_key_report(build["dim_product"], "dim_product", ["product_number"])
                     .withColumn("rule", F.concat(F.lit("natural_"), F.col("rule"))))
    if "fact_sale" in build.tables:
        parts.append(Q.primary_key_report(build["fact_sale"], "fact_sale", ["date_key", "product_key", "sales_associate_key"],
                                          nullable=("sales_associate_key",))
                     .withColumn("rule", F.concat(F.lit("grain_"), F.col("rule"))))
        parents = (("date_key", "dim_date"), ("product_key", "dim_product"),
                   ("sales_associate_key", "dim_sales_associate"))
        parts.append(Q.foreign_keys_report(build["fact_sale"], "fact_sale",
                                           [(column, build[parent]) for column, parent in parents]))
    return _union(parts)


def _union(parts: list) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---------------------------------------------------------------- publish


def release(spark: SparkSession, database: str = DATABASE) -> dict:
    """Storage location of every published table, by name."""
    if not spark.catalog.tableExists(f"{database}.release"):
        return {}
    return {r.table_name: r.location for r in spark.table(f"{database}.release").collect()}


def publish(spark: SparkSession, paths: dict, database: str = DATABASE) -> None:
    """Publish the files of a checked run, all tables at once.

    The view ``release`` lists every published table with its location, and replacing it is a single step:
    ``published`` reads by it, so it never mixes two runs. One view per table follows for use in SQL.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    rows = ", ".join(f"('{name}', '{path}')" for name, path in {**release(spark, database), **paths}.items())
    spark.sql(f"CREATE OR REPLACE VIEW {database}.release AS SELECT * FROM VALUES {rows} AS t(table_name, location)")
    for name, path in paths.items():
        point_view(spark, f"{database}.{name}", path)


def point_view(spark: SparkSession, view: str, path: str) -> None:
    spark.sql(f"CREATE OR REPLACE VIEW {view} AS SELECT * FROM parquet.`{path}`")


def published(spark: SparkSession, name: str, database: str = DATABASE) -> DataFrame:
    return spark.read.parquet(release(spark, database)[name])


def checked_publish(spark: SparkSession, build: Build, names: list | None = None, database: str = DATABASE) -> None:
    """Publish the build's tables only if every rule of every table passes; raise otherwise."""
    Q.require_clean(quality_report(build, skip_checked=True))
    chosen = names or list(build.paths)
    publish(spark, {n: build.paths[n] for n in chosen if not n.startswith("_")}, database)


def refresh(
    spark: SparkSession, sources: Sources, params: LoadParams = LoadParams(), database: str = DATABASE
) -> tuple[DataFrame, str]:
    """Rebuild staging, the dimensions and the fact, publish them together, report row counts.

    Returns the report (table_name, row_count) and the run directory holding the tables.
    """
    build = build_warehouse(spark, sources, params)
    write_rejects(build, sources)
    checked_publish(spark, build, database=database)
    order = ["stg_product_rating", "dim_date", "dim_product", "dim_sales_associate", "fact_sale"]
    counts = [
        published(spark, n, database).agg(F.count(F.lit(1)).cast("bigint").alias("row_count"))
        .select(F.lit(n).alias("table_name"), "row_count")
        for n in order
    ]
    return _union(counts), build.run_dir


def create_tables(spark: SparkSession, database: str = DATABASE, location: str | None = None) -> DataFrame:
    """Reset the namespace and create the empty, typed warehouse tables.

    Tables are external (their files live in a fresh run directory), so
    dropping the namespace never deletes data.  Columns carry their
    descriptions and the version columns their defaults; keys are recorded as
    table properties.  Returns one row per created column.
    """
    location = location or new_run_dir(spark, "tables")
    spark.sql(f"DROP DATABASE IF EXISTS {database} CASCADE")
    spark.sql(f"CREATE DATABASE {database}")
    for spec in S.TABLES:
        cols = []
        for name, dtype, nullable in spec.columns:
            piece = f"`{name}` {dtype}"
            if not nullable:
                piece += " NOT NULL"
            if name in spec.defaults:
                default = spec.defaults[name]
                piece += f" DEFAULT TIMESTAMP_NTZ '{default}'" if dtype == "timestamp_ntz" else f" DEFAULT '{default}'"
            if name in spec.comments:
                piece += " COMMENT '" + spec.comments[name].replace("'", "\\'") + "'"
            cols.append(piece)
        key = ",".join(spec.key)
        spark.sql(
            f"CREATE TABLE {database}.{spec.name} ({', '.join(cols)}) USING parquet "
            f"LOCATION '{location}/{spec.name}' TBLPROPERTIES ('primary_key' = '{key}')"
        )
    rows = []
    for spec in S.TABLES:
        for f in spark.table(f"{database}.{spec.name}").schema.fields:
            rows.append((spec.name, f.name, f.dataType.simpleString(), f.nullable,
                         spec.defaults.get(f.name), f.metadata.get("comment"), ",".join(spec.key)))
    return spark.createDataFrame(
        rows,
        "table_name string, column_name string, data_type string, nullable boolean, "
        "default_value string, comment string, primary_key string",
    )
