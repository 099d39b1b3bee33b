"""A stored product history that takes one product master extract per run, in any order.

Each version keeps the times of the extracts that confirmed it. So an extract that arrives late can split a version in
the right place without reading any earlier extract. The history and the list of applied extracts are
published in one step: a run counts whole or not at all, and an extract that was applied before changes nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.functions import expressions as X
from salesmart.operators import quality as Q
from salesmart.operators.history import add_states
from salesmart.operators.storage import materialize, new_run_dir
from salesmart.plans import schema as S
from salesmart.plans import warehouse as W

DATABASE = "salesmart_product_history"
TRACKED = ["product_name", "profit_margin", "product_style"]
VERSION = "product_number string, product_name string, profit_margin decimal(19,4), product_style string, seen_at array<timestamp_ntz>"


def product_states(extract: DataFrame) -> DataFrame:
    """The tracked values per product number of one extract; repeated rows count once."""
    state = F.struct(
        F.col("name").alias("product_name"), (F.col("list_price") - F.col("standard_cost")).cast(X.MONEY).alias("profit_margin"),
        X.style_label("style").alias("product_style"),
    )
    return extract.groupBy("product_number").agg(F.min(state).alias("state")).select("product_number", "state.*")


def start_history(spark: SparkSession, database: str = DATABASE) -> None:
    """Begin a new history without any version. Files of an earlier one stay where they are."""
    folder = new_run_dir(spark, "product_history")
    materialize(spark.createDataFrame([], VERSION + ", effective_date timestamp_ntz, expiration_date timestamp_ntz, current_status string"), f"{folder}/versions")
    materialize(spark.createDataFrame([], "extract_at timestamp_ntz"), f"{folder}/applied_extracts")
    W.publish(spark, {name: f"{folder}/{name}" for name in ("versions", "applied_extracts")}, database)


def apply_extract(spark: SparkSession, extract: DataFrame, at: dt.datetime, database: str = DATABASE) -> bool:
    """Apply the product master as it stood at ``at`` to the stored history; False if that was done before.

    Products that the extract lacks keep their versions.
    """
    applied = W.published(spark, "applied_extracts", database)
    if not applied.where(F.col("extract_at") == X.ts_lit(at)).isEmpty():
        return False
    stored = W.published(spark, "versions", database).select("product_number", *TRACKED, "seen_at")
    dated = add_states(stored, product_states(extract), at, ["product_number"], TRACKED)
    ended = dated.where(F.col("expiration_date").isNotNull()).withColumn("current_status", F.lit(X.EXPIRED))
    open_ended = S.with_defaults(dated.where(F.col("expiration_date").isNull()).drop("expiration_date"), S.DIM_PRODUCT)

    folder = new_run_dir(spark, "product_history")
    versions = materialize(ended.unionByName(open_ended), f"{folder}/versions")
    ordered = Q.range_rule("product_dates_ordered", "expiration_date", F.col("expiration_date") > F.col("effective_date"))
    Q.require_clean(
        Q.check_rules(versions, "versions", [*Q.not_null_rules(["product_number", "product_name", "profit_margin"]), ordered])
        .unionByName(Q.primary_key_report(versions, "versions", ["product_number", "effective_date"]))
    )
    materialize(applied.unionByName(spark.range(1).select(X.ts_lit(at).alias("extract_at"))).coalesce(1), f"{folder}/applied_extracts")
    W.publish(spark, {name: f"{folder}/{name}" for name in ("versions", "applied_extracts")}, database)
    return True


def stored_history(spark: SparkSession, database: str = DATABASE) -> DataFrame:
    """Every version with its values and the time for which it holds."""
    return W.published(spark, "versions", database).select("product_number", "effective_date", "expiration_date", *TRACKED, "current_status")
