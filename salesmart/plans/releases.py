"""Compare two releases of the warehouse before readers switch from one to the other."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.functions import expressions as X
from salesmart.operators.storage import materialize

#: What tells rows of a table apart in any release; the numbered keys are dealt anew by each load.
MATCHED_BY = {
    "dim_product": ("product_number",),
    "dim_sales_associate": ("last_name", "first_name", "commission", "sales_year"),
    "fact_sale": ("date", "product_number", "last_name", "first_name", "sales_year"),
}
NAMES = ("last_name", "first_name")


def comparable_rows(spark: SparkSession, release: dict[str, str], name: str) -> DataFrame:
    """A table of a release without numbered keys; fact rows get what their keys stand for."""
    read = lambda table: spark.read.parquet(release[table])
    rows = read(name)
    if name == "fact_sale":
        rows = (
            rows.join(read("dim_date").select("date_key", "date"), "date_key", "left")
            .join(read("dim_product").select("product_key", "product_number"), "product_key", "left")
            .join(read("dim_sales_associate").select("sales_associate_key", *NAMES, "sales_year"), "sales_associate_key", "left")
        )
    return rows.drop("sale_id", *[c for c in rows.columns if c.endswith("_key")])


def row_changes(old: DataFrame, new: DataFrame, matched_by: tuple[str, ...]) -> DataFrame:
    """Rows of ``new`` that ``old`` lacks, the reverse, and those that match but differ, each with old and new values.

    Each side has a row at most once by ``matched_by``. Names match whatever their case and trailing blanks; null
    matches null, and other columns that are null on both sides are equal.
    """
    keys = [f"match_{c}" for c in matched_by]
    values = [c for c in new.columns if c not in matched_by]

    def side(rows: DataFrame, label: str) -> DataFrame:
        return rows.select(*[(X.name_key(c) if c in NAMES else F.col(c)).alias(f"{label}_{k}") for c, k in zip(matched_by, keys)],
                           F.struct(*new.columns).alias(label))

    match = reduce(Column.__and__, [F.col(f"old_{k}").eqNullSafe(F.col(f"new_{k}")) for k in keys])
    differs = reduce(Column.__or__, [~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")) for c in values], F.lit(False))
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").when(differs, "changed")
    return side(old, "old").join(side(new, "new"), match, "full").select(change.alias("change"), "old", "new").where("change IS NOT NULL")


def compare_releases(spark: SparkSession, old: dict[str, str], new: dict[str, str], out: str) -> DataFrame:
    """Number of rows by table and change, from two releases given as the location of each table.

    Every row that was added, removed or changed is written to the folder of its table below ``out``, with its old and
    new values. The releases are only read. What is neither added nor changed in the new table is unchanged.
    """
    counts = []
    for name, matched_by in MATCHED_BY.items():
        rows = row_changes(comparable_rows(spark, old, name), comparable_rows(spark, new, name), matched_by)
        changes = materialize(rows, f"{out}/{name}")
        found = {r.change: r["count"] for r in changes.groupBy("change").count().collect()}
        found["unchanged"] = spark.read.parquet(new[name]).count() - found.get("added", 0) - found.get("changed", 0)
        counts += [(name, change, n) for change, n in found.items() if n]
    return spark.createDataFrame(counts, "table_name string, change string, row_count bigint")
