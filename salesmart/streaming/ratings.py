"""Continuous ingest of delivered rating files.

Delivered files land as Parquet rows ``(file_name, received_at, content)`` in
a landing folder.  The stream drops any file name it has already seen (the
names live in the query's checkpointed state, so a redelivery months later is
still ignored), then parses each file inside its own row exactly as the batch
ingest does: acceptance is decided per file without any aggregation.  Each
micro-batch writes its accepted ratings and its rejects into folders named by
batch id, overwriting on replay, so a batch that is re-run after a failure
writes the same files again: the staged result is exactly once across stops
and restarts, whatever the batch sizes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.sources import rating_files as RF
from salesmart.sources.tables import SCHEMAS

KINDS = {"csv": "rating_csv_files", "json": "rating_json_files"}


def _batch_writer(kind: str, out_dir: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()  # written twice, as ratings and as rejects
        if kind == "csv":
            ratings = RF.parse_rating_csv(batch, dedupe=False).withColumnRenamed("line_number", "item")
            rejects = RF.rating_csv_rejects(batch, dedupe=False)
        else:
            ratings = RF.parse_rating_json(batch, dedupe=False).withColumnRenamed("position", "item")
            rejects = RF.rating_json_rejects(batch, dedupe=False)
        ratings = ratings.select(F.lit(kind).alias("source"), "file_name", "item", "product_id", "rating")
        ratings.write.mode("overwrite").parquet(f"{out_dir}/ratings/source={kind}/batch={batch_id}")
        rejects.write.mode("overwrite").parquet(f"{out_dir}/rejects/source={kind}/batch={batch_id}")
        batch.unpersist()

    return write


def start_rating_ingest(
    spark: SparkSession,
    landing_dir: str,
    kind: str,
    out_dir: str,
    checkpoint_dir: str,
    files_per_batch: int = 1,
    available_now: bool = True,
):
    """Start the stream over one kind of delivered file ('csv' or 'json'); returns the query."""
    deliveries = (
        spark.readStream.schema(SCHEMAS[KINDS[kind]])
        .option("maxFilesPerTrigger", files_per_batch)
        .option("recursiveFileLookup", "true")
        .parquet(landing_dir)
    )
    first_delivery = deliveries.dropDuplicates(["file_name"])
    writer = first_delivery.writeStream.foreachBatch(_batch_writer(kind, out_dir)).option(
        "checkpointLocation", checkpoint_dir
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.queryName(f"rating_ingest_{kind}_{abs(hash(out_dir)) % 10**8}").start()


def staged_stream_ratings(spark: SparkSession, out_dir: str) -> DataFrame:
    """All ratings staged so far by the ingest streams writing to ``out_dir``."""
    path = f"{out_dir}/ratings"
    df = spark.read.option("basePath", path).parquet(path)
    return df.select("source", "file_name", F.col("item").cast("int").alias("item"), "product_id", "rating")


def stream_rejects(spark: SparkSession, out_dir: str) -> DataFrame:
    path = f"{out_dir}/rejects"
    return spark.read.option("basePath", path).parquet(path)
