"""One stored copy of the sales fact that serves lookups by date, by product and by sales associate.

Each key column is cut into slices with equal numbers of fact rows. The bits of the three slice numbers are interleaved
into a place on a space-filling (Z-order) curve, and the fact is stored along that curve. A part is a stretch of it, so
it is narrow in all three columns. The small table ``zones`` holds the range of every column in
every part, and a lookup reads only the parts whose range has the value.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.operators.storage import materialize
from salesmart.plans import schema as S
from salesmart.plans import warehouse as W
from salesmart.plans.facts import FACT_KEYS

DATABASE = "salesmart_lookups"
#: Slices per column are 2 to this power; finer ones than the parts need keep row groups narrow as well.
BITS = 4


def slice_number(column: str, cuts: list) -> Column:
    """How many of the ascending ``cuts`` lie below the value; a null lies before all."""
    below = [F.coalesce(F.col(column) > F.lit(int(c)), F.lit(False)).cast("int") for c in cuts]
    return reduce(lambda a, b: a + b, below, F.lit(0))


def place_on_curve(numbers: list, bits: int = BITS) -> Column:
    """The slice numbers with their bits interleaved, the highest bits first."""
    taken = [F.shiftleft(F.shiftright(n, bit).bitwiseAND(F.lit(1)), bit * len(numbers) + len(numbers) - 1 - k) for bit in range(bits) for k, n in enumerate(numbers)]
    return reduce(lambda a, b: a + b, taken)


def store_for_lookups(fact: DataFrame, folder: str, parts: int = 64) -> dict:
    """Write the fact in at most ``parts`` parts, with their zones, below ``folder``; returns both paths by table name."""
    if parts < 1:
        raise ValueError("parts must be at least 1")
    part_bits = min(parts.bit_length() - 1, BITS * len(FACT_KEYS))
    shares = [k / 2**BITS for k in range(1, 2**BITS)]
    cuts = fact.approxQuantile(FACT_KEYS, shares, 0.005)
    numbers = [slice_number(key, found) for key, found in zip(FACT_KEYS, cuts)]
    placed = fact.withColumn("_place", place_on_curve(numbers))
    placed = placed.withColumn("part", F.shiftright("_place", BITS * len(FACT_KEYS) - part_bits))
    order = ["_place", *FACT_KEYS]  # the keys let one crowded place spread over several files
    paths = {"fact_sale": f"{folder}/fact_sale", "zones": f"{folder}/zones"}
    placed.repartitionByRange(*order).sortWithinPartitions(*order).drop("_place").write.partitionBy("part").parquet(paths["fact_sale"])

    ranges = [f(key).alias(f"{name}_{key}") for key in FACT_KEYS for name, f in (("min", F.min), ("max", F.max))]
    stored = read_parts(fact.sparkSession, paths["fact_sale"])
    materialize(stored.groupBy("part").agg(F.count("*").alias("fact_rows"), *ranges).coalesce(1), paths["zones"])
    return paths


def read_parts(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(f"{S.FACT_SALE.ddl()}, part int").parquet(path).select("part", *S.FACT_SALE.names)


def stored_fact(spark: SparkSession, database: str = DATABASE) -> DataFrame:
    return read_parts(spark, W.release(spark, database)["fact_sale"])


def lookup(spark: SparkSession, column: str, value: int, database: str = DATABASE) -> DataFrame:
    """The fact rows with ``value`` in a key column, read from the parts that can hold it."""
    zones = W.published(spark, "zones", database)
    parts = [r.part for r in zones.where(F.lit(value).between(F.col(f"min_{column}"), F.col(f"max_{column}"))).select("part").collect()]
    return stored_fact(spark, database).where(F.col("part").isin(parts) & (F.col(column) == value))
