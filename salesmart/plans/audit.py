"""Account for every source row of a load: one outcome per row, and a table of the rejected ones.

The outcomes are counted while the rejects are written, so each extract is gone through once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from salesmart.operators.lookup import lookup_join
from salesmart.operators.storage import materialize
from salesmart.plans.dimensions import named_sales_people
from salesmart.plans.facts import LOADED, REASONS
from salesmart.sources import rating_files as RF
from salesmart.sources.tables import Sources, distinct_rows

MALFORMED, REPEATED = "malformed", "repeated"
OUTCOMES = (LOADED, MALFORMED, *REASONS)


def file_outcomes(verdicts: DataFrame) -> DataFrame:
    return verdicts.select(F.col("file_name").alias("row_id"), F.when(F.col("accepted"), LOADED).otherwise(MALFORMED).alias("outcome"))


def order_outcomes(sources: Sources) -> DataFrame:
    orders = distinct_rows(sources.sales_order_header, "sales_order_header", ["sales_person_id"])
    people = named_sales_people(sources).select("sales_person_id", F.lit(True).alias("known"))
    outcome = F.when(F.col("sales_person_id").isNull(), "no_sales_person").when(F.col("known").isNull(), "unknown_sales_person").otherwise(LOADED)
    return lookup_join(orders, people, "sales_person_id", "left").select(F.col("sales_order_id").cast("string").alias("row_id"), outcome.alias("outcome"))


def audit_load(spark: SparkSession, sources: Sources, lines: DataFrame, folder: str) -> tuple[DataFrame, DataFrame]:
    """Rows per table and outcome, and the rejected rows (table_name, row_id, outcome) as a table below ``folder``.

    ``lines`` holds every distinct order line with the reason why it is left out, or that it is loaded. Of rows that
    were delivered several times one gets an outcome of its own and the others are ``repeated``.
    """
    tables = {
        "product_review": distinct_rows(sources.product_review, "product_review", []).select(F.col("product_review_id").cast("string").alias("row_id"), F.lit(LOADED).alias("outcome")),
        "rating_csv_files": file_outcomes(RF.csv_file_verdicts(sources.rating_csv_files)),
        "rating_json_files": file_outcomes(RF.json_file_verdicts(sources.rating_json_files)),
        "sales_order_header": order_outcomes(sources),
        "sales_order_detail": lines.select(F.col("sales_order_detail_id").cast("string").alias("row_id"), F.col("reason").alias("outcome")),
    }
    counts = []
    for name, outcomes in tables.items():
        seen = Observation()
        counted = outcomes.observe(seen, *[F.count_if(F.col("outcome") == o).alias(o) for o in OUTCOMES])
        counted.where(F.col("outcome") != LOADED).write.parquet(f"{folder}/load_rejects/table_name={name}")
        found = seen.get
        counts += [(name, outcome, n) for outcome, n in found.items()]
        counts.append((name, REPEATED, sources.table(name).count() - sum(found.values())))
    report = spark.createDataFrame([c for c in counts if c[2]], "table_name string, outcome string, row_count bigint")
    return materialize(report, f"{folder}/load_audit"), spark.read.parquet(f"{folder}/load_rejects")
