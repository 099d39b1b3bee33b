"""Running daily sales per product while order lines stream in.

Order lines arrive as a stream; order headers are a static lookup for the
order date.  A redelivered line (same ``sales_order_detail_id``) is dropped
by the query's checkpointed de-duplication state, lines whose order is
missing fall out of the inner stream-static join, and late lines simply
update their day.  Each micro-batch writes what its new lines add to every
(day, product) to a folder named by its batch id (overwritten on replay), and
the current table is the sum of these additions.  So the ids of seen lines are
the only state; they live on disk and in the checkpoint, not in memory, and a
stopped query resumes where it left off.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.operators.storage import materialize, new_run_dir
from salesmart.sources.tables import SCHEMAS, distinct_rows

#: Seen line ids outgrow memory, so they are kept in RocksDB, whose own memory is bounded too.
STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def order_days(headers: DataFrame) -> DataFrame:
    orders = distinct_rows(headers, "sales_order_header", ["order_date"])
    return orders.select("sales_order_id", F.to_date("order_date").alias("order_day"))


def daily_product_sales(lines: DataFrame, days: DataFrame) -> DataFrame:
    """The sales of distinct ``lines``, given the day of each order."""
    return lines.join(days, "sales_order_id").groupBy("order_day", "product_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("lines"),
        F.sum("order_qty").cast("bigint").alias("order_qty"),
        F.sum("line_total").cast("decimal(38,6)").alias("sales_amount"),
    )


def start_daily_product_sales(
    spark: SparkSession,
    landing_dir: str,
    headers: DataFrame,
    out_dir: str,
    checkpoint_dir: str,
    files_per_batch: int = 1,
    available_now: bool = True,
):
    """Start the stream over order-line files in ``landing_dir``; returns the query."""
    lines = (
        spark.readStream.schema(SCHEMAS["sales_order_detail"])
        .option("maxFilesPerTrigger", files_per_batch)
        .option("recursiveFileLookup", "true")
        .parquet(landing_dir)
        .select("sales_order_id", "sales_order_detail_id", "product_id", "order_qty", "line_total")
    )

    # One row per order is found once, not again in every batch.
    days = materialize(order_days(headers), f"{new_run_dir(spark, 'order-days')}/order_days")

    def write(new_lines: DataFrame, batch_id: int) -> None:
        daily_product_sales(new_lines, days).write.mode("overwrite").parquet(f"{out_dir}/additions/batch={batch_id}")

    writer = (
        lines.dropDuplicates(["sales_order_detail_id"])
        .writeStream.outputMode("append")
        .foreachBatch(write)
        .option("checkpointLocation", checkpoint_dir)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    before = {name: spark.conf.get(name, None) for name in STATE_CONF}
    for name, value in STATE_CONF.items():
        spark.conf.set(name, value)
    try:
        return writer.start()  # the query keeps the settings that it starts with
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def current_daily_product_sales(spark: SparkSession, out_dir: str) -> DataFrame:
    """The table as of the last completed batch: all additions to each (day, product)."""
    additions = spark.read.parquet(f"{out_dir}/additions")
    return additions.groupBy("order_day", "product_id").agg(
        F.sum("lines").alias("lines"), F.sum("order_qty").alias("order_qty"), F.sum("sales_amount").cast("decimal(38,6)").alias("sales_amount")
    )
