"""Data-quality rules as DataFrame jobs.

Parquet tables accept but do not enforce keys, ``NOT NULL`` or ``CHECK``
constraints, so each rule is counted with an aggregate over the table.  Rules
of one table are evaluated together in a single ``agg`` pass; foreign keys
are left-anti joins against the (small, size-checked) parent.  Every check
returns rows of ``(table_name, rule, column_name, violations)``; any non-zero
count blocks publishing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.operators.lookup import lookup_join
from salesmart.operators.tasks import dealt_out

REPORT_SCHEMA = "table_name string, rule string, column_name string, violations bigint"
SMALLINT_MIN, SMALLINT_MAX = -32768, 32767


class QualityError(RuntimeError):
    """A table broke at least one rule and must not be published."""

    def __init__(self, failures: list):
        self.failures = failures
        text = "; ".join(f"{r['table_name']}.{r['column_name'] or '*'} {r['rule']}: {r['violations']}" for r in failures)
        super().__init__(f"quality rules failed: {text}")


def _violations(df: DataFrame, table: str, rules: list[tuple[str, str | None, Column]]) -> DataFrame:
    """Count rows breaking each rule in one pass; ``rules`` holds (rule, column, broken-predicate)."""
    spark = df.sparkSession
    if not rules:
        return spark.createDataFrame([], REPORT_SCHEMA)
    counts = df.agg(*[F.count_if(broken).alias(f"_r{i}") for i, (_, _, broken) in enumerate(rules)])
    stacked = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(rule).alias("rule"),
                    F.lit(column).cast("string").alias("column_name"),
                    F.col(f"_r{i}").cast("bigint").alias("violations"),
                )
                for i, (rule, column, _) in enumerate(rules)
            ]
        )
    )
    return counts.select(stacked.alias("r")).select(F.lit(table).alias("table_name"), "r.*")


def not_null_rules(columns: list[str]) -> list:
    return [("not_null", c, F.col(c).isNull()) for c in columns]


def range_rule(name: str, column: str, predicate: Column) -> tuple:
    """A rule that a null value passes."""
    return (name, column, ~F.coalesce(predicate, F.lit(True)))


def width_rules(widths: dict) -> list:
    """Text longer than its limit (in characters), or a number outside smallint."""
    out = []
    for column, limit in widths.items():
        c = F.col(column)
        if limit == "smallint":
            out.append(("width", column, c.isNotNull() & ((c > SMALLINT_MAX) | (c < SMALLINT_MIN))))
        else:
            out.append(("width", column, c.isNotNull() & (F.char_length(c) > F.lit(limit))))
    return out


def check_rules(df: DataFrame, table: str, rules: list) -> DataFrame:
    return _violations(df, table, rules)


def check_primary_key(df: DataFrame, table: str, key: list[str], nullable: tuple = ()) -> DataFrame:
    """Rows, null keys and duplicate keys (rows with a non-null key minus distinct non-null keys).

    One grouping on the key, in tasks with a bounded number of rows, then a
    global sum over the groups.  Columns in ``nullable`` may be null, a null
    then counting as one value of the key.
    """
    present = F.lit(True)
    for k in key:
        if k not in nullable:
            present = present & F.col(k).isNotNull()
    per_key = dealt_out(df.select(*key), *key).groupBy(*key).agg(F.count(F.lit(1)).alias("_n")).withColumn("_present", present)
    return per_key.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce(F.sum(F.when(~F.col("_present"), F.col("_n"))), F.lit(0)).cast("bigint").alias("null_keys"),
        F.coalesce(F.sum(F.when(F.col("_present"), F.col("_n") - 1)), F.lit(0)).cast("bigint").alias("duplicate_keys"),
    ).select(F.lit(table).alias("table_name"), "rows", "null_keys", "duplicate_keys")


def primary_key_report(df: DataFrame, table: str, key: list[str], nullable: tuple = ()) -> DataFrame:
    """The primary-key counts as report rows."""
    pk = check_primary_key(df, table, key, nullable)
    column = ",".join(key)
    return pk.select(
        "table_name",
        F.explode(
            F.array(
                F.struct(F.lit("null_key").alias("rule"), F.lit(column).alias("column_name"), F.col("null_keys").alias("violations")),
                F.struct(F.lit("duplicate_key").alias("rule"), F.lit(column).alias("column_name"), F.col("duplicate_keys").alias("violations")),
            )
        ).alias("r"),
    ).select("table_name", "r.*")


def check_foreign_key(child: DataFrame, parent: DataFrame, column: str, parent_column: str | None = None) -> DataFrame:
    """Non-null child values and those absent from the parent key; a null value is not checked."""
    parent_column = parent_column or column
    keys = parent.select(F.col(parent_column).alias(column)).distinct().withColumn("_found", F.lit(True))
    checked = child.where(F.col(column).isNotNull()).select(column)
    marked = lookup_join(checked, keys, column, "left")
    return marked.agg(
        F.count(F.lit(1)).cast("bigint").alias("checked_rows"),
        F.count_if(F.col("_found").isNull()).cast("bigint").alias("violations"),
    ).select(F.lit(column).alias("key_column"), "checked_rows", "violations")


def foreign_key_report(child: DataFrame, table: str, parent: DataFrame, column: str) -> DataFrame:
    fk = check_foreign_key(child, parent, column)
    return fk.select(
        F.lit(table).alias("table_name"), F.lit("foreign_key").alias("rule"),
        F.col("key_column").alias("column_name"), "violations",
    )


def foreign_keys_report(child: DataFrame, table: str, parents: list[tuple[str, DataFrame]]) -> DataFrame:
    """Foreign-key violations of several columns, counted in one pass over ``child``.

    ``parents`` holds (column, parent table keyed by the same column name).
    Each parent's distinct keys join as a size-checked lookup, so the child is
    scanned once however many keys it has; null values are not checked.
    """
    columns = [c for c, _ in parents]
    marked = child.select(*dict.fromkeys(columns))
    for i, (column, parent) in enumerate(parents):
        keys = parent.select(column).distinct().withColumn(f"_found{i}", F.lit(True))
        marked = lookup_join(marked, keys, column, "left")
    counts = marked.agg(
        *[
            F.count_if(F.col(c).isNotNull() & F.col(f"_found{i}").isNull()).cast("bigint").alias(f"_v{i}")
            for i, c in enumerate(columns)
        ]
    )
    stacked = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit("foreign_key").alias("rule"),
                    F.lit(c).alias("column_name"),
                    F.col(f"_v{i}").alias("violations"),
                )
                for i, c in enumerate(columns)
            ]
        )
    )
    return counts.select(stacked.alias("r")).select(F.lit(table).alias("table_name"), "r.*")


def failures(report: DataFrame) -> list:
    """Rows of a report with violations; the report is a few rows per table."""
    return [r.asDict() for r in report.where(F.col("violations") != 0).collect()]


def require_clean(report: DataFrame) -> None:
    bad = failures(report)
    if bad:
        raise QualityError(bad)
