"""Merge of late order rows into a loaded sales fact.

A load keeps, beside the published fact, a *state* table at the fact grain
with each row's ``sale_id`` and exact sums (units, gross discount, unrounded
profit and the number of lines), because rounded profits cannot be added up
again exactly.  A merge reads only the orders touched since (an order whose
header or any line arrived or changed at or after the cutoff):

    new state = old state - old contribution of touched orders
                          + new contribution of touched orders

Only the state rows that these orders touch are added up again; the others
are carried over without a shuffle of their own.  Rows whose line count drops
to zero disappear, rows that existed keep their ``sale_id`` and new rows get
ids after the largest one.  The calendar and the products are those of the
load, so after a change of the product master the fact needs a full load.
Late orders can add associates and so renumber their keys: the associate
dimension is built anew, and the state's keys follow by name and year.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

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
from salesmart.plans.facts import FACT_KEYS, LOADED, resolve_lines
from salesmart.sources.tables import Sources

#: Dimensions that late orders cannot change.
KEPT = ("dim_date", "dim_product")
SUMS = ["order_qty", "gross_discount", "profit_exact", "lines"]


@dataclass
class LoadedFact:
    """The dimensions of a load and its state table."""

    build: W.Build
    state: DataFrame


def _contributions(lines: DataFrame, sign: int = 1) -> DataFrame:
    loaded = lines.where(F.col("reason") == LOADED)
    s = F.lit(sign)
    return loaded.groupBy(*FACT_KEYS).agg(
        (F.sum("order_qty") * s).cast("bigint").alias("order_qty"),
        (F.sum("gross_discount") * s).cast("decimal(38,4)").alias("gross_discount"),
        (F.sum("line_profit") * s).cast("decimal(38,6)").alias("profit_exact"),
        (F.count(F.lit(1)) * s).cast("bigint").alias("lines"),
    )


def _resolve(sources: Sources, build: W.Build) -> DataFrame:
    return resolve_lines(sources, build["dim_date"], build["dim_product"], build["dim_sales_associate"])


def _fact(state: DataFrame) -> DataFrame:
    rows = state.select(
        "sale_id", "order_qty", F.col("gross_discount").cast(X.MONEY).alias("gross_discount"),
        X.round_money("profit_exact").alias("profit_margin"), *FACT_KEYS,
    )
    return S.conform(rows, S.FACT_SALE)


def first_load(spark: SparkSession, sources: Sources, params: LoadParams, run_dir: str) -> LoadedFact:
    """Load the state from all order rows of ``sources``."""
    build = W.build_dimensions(spark, sources, params, run_dir)
    keyed = assign_consecutive_keys(
        _contributions(_resolve(sources, build)), [F.col(k) for k in FACT_KEYS], "sale_id", f"{run_dir}/_keys/fact"
    )
    return LoadedFact(build, materialize(keyed, f"{run_dir}/fact_state"))


def _touched_orders(sources: Sources, cutoff: dt.datetime) -> DataFrame:
    late = X.ts_lit(cutoff)
    h = sources.sales_order_header.where(F.col("modified_date") >= late).select("sales_order_id")
    d = sources.sales_order_detail.where(F.col("modified_date") >= late).select("sales_order_id")
    return h.unionByName(d).distinct()


def _restrict(sources: Sources, orders: DataFrame) -> Sources:
    return sources.replace(
        sales_order_header=lookup_join(sources.sales_order_header, orders, "sales_order_id", "left_semi"),
        sales_order_detail=lookup_join(sources.sales_order_detail, orders, "sales_order_id", "left_semi"),
    )


def _associate_key_map(old_dim: DataFrame, new_dim: DataFrame) -> DataFrame:
    def natural(d: DataFrame, key: str) -> DataFrame:
        return d.select(
            X.name_key("last_name").alias("lk"), X.name_key("first_name").alias("fk"), "sales_year",
            F.col("sales_associate_key").alias(key),
        )

    return natural(old_dim, "_old").join(natural(new_dim, "_new"), ["lk", "fk", "sales_year"]).select("_old", "_new")


def _rekey(rows: DataFrame, key_map: DataFrame) -> DataFrame:
    """``rows`` under the new associate keys; an associate-year that is gone keeps its old key, negated."""
    mapped = lookup_join(rows, key_map, rows["sales_associate_key"] == key_map["_old"], "left")
    return mapped.withColumn(
        "sales_associate_key", F.coalesce("_new", -F.col("sales_associate_key")).cast("int")
    ).drop("_old", "_new")


def merge(
    spark: SparkSession, loaded: LoadedFact, sources: Sources, cutoff: dt.datetime, params: LoadParams, run_dir: str
) -> LoadedFact:
    """The state after every order row of ``sources`` modified at or after ``cutoff``, the time of the load."""
    old = loaded.build
    build = W.Build(run_dir, tables={n: old[n] for n in KEPT}, paths={n: old.paths[n] for n in KEPT})
    W.build_dim_sales_associate_table(build, sources, params)
    key_map = _associate_key_map(old["dim_sales_associate"], build["dim_sales_associate"])

    touched = materialize(_touched_orders(sources, cutoff), f"{run_dir}/touched_orders")
    before = _restrict(sources.modified_before(X.ts_lit(cutoff)), touched)
    change = materialize(
        _rekey(_contributions(_resolve(before, old), sign=-1), key_map)
        .unionByName(_contributions(_resolve(_restrict(sources, touched), build))),
        f"{run_dir}/changes",
    )
    changed_keys = materialize(change.select(*FACT_KEYS).distinct(), f"{run_dir}/changed_keys")

    carried = _rekey(loaded.state, key_map)
    affected = lookup_join(carried, changed_keys, FACT_KEYS, "left_semi").unionByName(change, allowMissingColumns=True)
    summed = materialize(
        affected.groupBy(*FACT_KEYS).agg(F.max("sale_id").alias("sale_id"), *[F.sum(c).alias(c) for c in SUMS])
        .where(F.col("lines") > 0),
        f"{run_dir}/affected",
    )
    largest = loaded.state.agg(F.max("sale_id")).first()[0] or 0
    fresh = assign_consecutive_keys(
        summed.where(F.col("sale_id").isNull()).drop("sale_id"), [F.col(k) for k in FACT_KEYS], "sale_id",
        f"{run_dir}/_keys/fact", start=int(largest) + 1,
    )
    state = (
        lookup_join(carried, changed_keys, FACT_KEYS, "left_anti")
        .unionByName(summed.where(F.col("sale_id").isNotNull())).unionByName(fresh)
    )
    return LoadedFact(build, materialize(state, f"{run_dir}/fact_state"))


def publish_fact(spark: SparkSession, loaded: LoadedFact, database: str = "salesmart_incremental") -> DataFrame:
    """Check widths, keys and foreign keys, then publish the fact together with the dimensions that it refers to."""
    build, path = loaded.build, f"{loaded.build.run_dir}/fact_sale"
    Q.require_clean(Q.check_rules(loaded.state, "fact_sale", Q.width_rules({"order_qty": "smallint"})))
    fact = materialize(_fact(loaded.state), path)
    parents = (("date_key", "dim_date"), ("product_key", "dim_product"), ("sales_associate_key", "dim_sales_associate"))
    Q.require_clean(
        Q.primary_key_report(fact, "fact_sale", ["sale_id"])
        .unionByName(Q.primary_key_report(fact, "fact_sale", FACT_KEYS))
        .unionByName(Q.foreign_keys_report(fact, "fact_sale", [(column, build[parent]) for column, parent in parents]))
    )
    W.publish(spark, {**build.paths, "fact_sale": path}, database)
    return W.published(spark, "fact_sale", database)


def load_and_merge(
    spark: SparkSession, sources: Sources, cutoff: dt.datetime, params: LoadParams = LoadParams()
) -> DataFrame:
    """Load the rows modified before ``cutoff``, merge everything that arrived later and publish the merged fact."""
    run_dir = new_run_dir(spark, "fact_merge")
    loaded = first_load(spark, sources.modified_before(X.ts_lit(cutoff)), params, f"{run_dir}/first")
    return publish_fact(spark, merge(spark, loaded, sources, cutoff, params, f"{run_dir}/merge"))
