"""A sales fact that is loaded period by period.

Each run writes the rows of its dates to a folder of its own and never touches another run's files. The small table
``fact_parts`` says for which dates each run's rows count. A run takes its dates away from the runs before it, so
loading a period again replaces just that period. The new list is published in one step together with
the dimensions: readers see a run whole or not at all, and a run that fails changes nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.functions import expressions as X
from salesmart.operators import quality as Q
from salesmart.operators.keys import assign_consecutive_keys
from salesmart.operators.lookup import lookup_join
from salesmart.operators.storage import materialize, new_run_dir
from salesmart.params import LoadParams
from salesmart.plans import schema as S
from salesmart.plans import warehouse as W
from salesmart.plans.facts import FACT_KEYS, fact_rollup, loadable_lines, resolve_lines, tasks_for_lines
from salesmart.sources.tables import Sources

DATABASE = "salesmart_periods"
DIMENSIONS = ("dim_date", "dim_product", "dim_sales_associate")
PARTS = "load_run int, location string, first_key int, last_key int, last_sale_id int"

#: What names a row of a dimension, whatever its key is.
NAMED_BY = {
    "dim_product": ["product_number"],
    "dim_sales_associate": ["last_name_key", "first_name_key", "commission", "sales_year"],
}


def _named(dimension: DataFrame) -> DataFrame:
    if "last_name" not in dimension.columns:
        return dimension
    return dimension.withColumns({"last_name_key": X.name_key("last_name"), "first_name_key": X.name_key("first_name")})


def with_kept_keys(fresh: DataFrame, published: DataFrame, name: str, scratch: str) -> DataFrame:
    """The rows of ``fresh`` under the keys that ``published`` has for them, new rows under further keys.

    Published rows that are missing from ``fresh`` stay, as loaded periods may refer to them.
    """
    spec, by = S.BY_NAME[name], NAMED_BY[name]
    key = spec.key[0]
    fresh, old = _named(fresh).drop(key), _named(published)
    known = fresh.join(old.select(*by, key), by, "left")
    largest = old.agg(F.max(key)).first()[0] or 0
    added = assign_consecutive_keys(known.where(F.col(key).isNull()).drop(key), by, key, scratch, start=int(largest) + 1)
    gone = old.join(fresh.select(*by), by, "left_anti")
    rows = [df.select(*spec.names) for df in (known.where(F.col(key).isNotNull()), added, gone)]
    return rows[0].unionByName(rows[1]).unionByName(rows[2])


def refresh_dimensions(spark: SparkSession, sources: Sources, params: LoadParams = LoadParams(), database: str = DATABASE) -> None:
    """Publish the dimensions of the current extracts; rows that were published before keep their keys.

    To be called before periods are loaded from extracts that have changed.
    """
    before = W.release(spark, database)
    build = W.build_dimensions(spark, sources, params)
    for name in NAMED_BY:
        if name in before:
            path = f"{build.run_dir}/{name}_kept_keys"
            rows = with_kept_keys(build[name], spark.read.parquet(before[name]), name, f"{build.run_dir}/_keys/{name}_added")
            build.tables[name] = build.wide[name] = materialize(S.conform(rows, S.BY_NAME[name]), path)
            build.paths[name] = path
    W.checked_publish(spark, build, list(DIMENSIONS), database)


def start_fact(spark: SparkSession, sources: Sources, params: LoadParams = LoadParams(), database: str = DATABASE) -> None:
    """Begin a new fact without any period, with dimensions numbered from 1. Files of an earlier fact stay where they are."""
    spark.sql(f"DROP VIEW IF EXISTS {database}.release")
    refresh_dimensions(spark, sources, params, database)


def parts_of(spark: SparkSession, database: str = DATABASE) -> list:
    """The parts of the published fact: a few rows per run."""
    location = W.release(spark, database).get("fact_parts")
    return spark.read.parquet(location).orderBy("first_key").collect() if location else []


def without_keys(parts: list, first: int, last: int) -> list:
    """``parts`` less the dates with keys from ``first`` to ``last``; a part around them becomes two."""
    left = []
    for run, location, start, end, sale_id in parts:
        left += [(run, location, a, b, sale_id) for a, b in ((start, min(end, first - 1)), (max(start, last + 1), end)) if a <= b]
    return left


def fact_of(spark: SparkSession, parts: list) -> DataFrame:
    """All rows that count, read in one scan; files are ordered by date, so row groups of replaced dates are skipped."""
    schema = "load_run int, " + S.FACT_SALE.ddl()
    if not parts:
        return spark.createDataFrame([], schema)
    counts = F.lit(False)
    for run, _, first, last, _ in parts:
        counts = counts | ((F.col("load_run") == run) & F.col("date_key").between(first, last))
    return spark.read.schema(schema).parquet(*sorted({p[1] for p in parts})).where(counts)


def published_fact(spark: SparkSession, database: str = DATABASE) -> DataFrame:
    return fact_of(spark, parts_of(spark, database))


def orders_between(sources: Sources, start: dt.date, end: dt.date) -> Sources:
    """The order extracts reduced to orders dated ``start`` to ``end`` and their lines."""
    day_after = X.ts_lit(end + dt.timedelta(days=1))
    orders = sources.sales_order_header.where((F.col("order_date") >= X.ts_lit(start)) & (F.col("order_date") < day_after))
    lines = lookup_join(sources.sales_order_detail, orders.select("sales_order_id"), "sales_order_id", "left_semi")
    return sources.replace(sales_order_header=orders, sales_order_detail=lines)


def load_period(spark: SparkSession, sources: Sources, start: dt.date, end: dt.date, database: str = DATABASE) -> int:
    """Load the fact rows dated ``start`` to ``end``, both included, in place of those loaded for these dates before.

    Returns the number of the run. Other rows stay as they are, ``sale_id`` included. Dates outside the calendar are
    not loaded. Keys are checked against the published dimensions before anything is published.
    """
    at = W.release(spark, database)
    dims = {name: spark.read.parquet(at[name]) for name in DIMENSIONS}
    first, last = dims["dim_date"].where(F.col("date").between(X.ts_lit(start), X.ts_lit(end))).agg(F.min("date_key"), F.max("date_key")).first()
    if first is None:
        raise ValueError(f"no day from {start} to {end} is in the calendar")
    before = [tuple(p) for p in parts_of(spark, database)]
    run, last_id = (max((p[k] for p in before), default=0) for k in (0, 4))
    run += 1

    folder = new_run_dir(spark, f"fact_period_{run}")
    lines = loadable_lines(resolve_lines(orders_between(sources, start, end), *dims.values()))
    tasks = tasks_for_lines(sources)
    keyed = assign_consecutive_keys(fact_rollup(lines, tasks), FACT_KEYS, "sale_id", f"{folder}/_keys", start=last_id + 1, partitions=tasks)
    Q.require_clean(Q.check_rules(keyed, "fact_sale", W.fact_sale_rules()))
    ordered = S.conform(keyed, S.FACT_SALE).repartitionByRange("date_key").sortWithinPartitions("date_key")
    rows = materialize(ordered.select(F.lit(run).alias("load_run"), "*"), f"{folder}/fact_sale")
    Q.require_clean(
        Q.primary_key_report(rows, "fact_sale", ["sale_id"])
        .unionByName(Q.primary_key_report(rows, "fact_sale", FACT_KEYS))
        .unionByName(Q.foreign_keys_report(rows, "fact_sale", [(k, dims[name]) for k, name in zip(FACT_KEYS, DIMENSIONS)]))
    )
    last_id = rows.agg(F.max("sale_id")).first()[0] or last_id
    parts = [*without_keys(before, first, last), (run, f"{folder}/fact_sale", first, last, last_id)]
    materialize(spark.createDataFrame(parts, PARTS).coalesce(1), f"{folder}/fact_parts")
    W.publish(spark, {"fact_parts": f"{folder}/fact_parts"}, database)
    return run
