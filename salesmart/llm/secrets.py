"""Secret scans over versioned contents: each distinct content is scanned once for each version of the rules.

A ledger table below a folder keeps one row per content address (SHA-256) and rule version with what was found. A
run scans only the pairs that the ledger lacks, adds them, and joins the findings back to all paths.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.operators.storage import materialize, new_run_dir

#: Kind, pattern, and the part of a match that must have at least so many characters.
BASE_RULES = [
    ("assign", r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 8),
    ("access", r"AKIA[A-Z0-9]{12,}", 0, 16),
    ("hex", r"[0-9a-f]{32,}", 0, 32),
]

#: Forms that the base rules miss: private key blocks, signed web tokens, prefixed access tokens, upper-case digests.
MORE_RULES = [
    ("private_key", r"-----BEGIN [A-Z ]{0,40}PRIVATE KEY-----", 0, 1),
    ("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}", 0, 1),
    ("service_token", r"\b(?:gh[pousr]_|glpat-|xox[abprs]-|sk_live_)[A-Za-z0-9_-]{16,}", 0, 1),
    ("upper_hex", r"\b(?=[A-F]*[0-9])(?=[0-9]*[A-F])[0-9A-F]{32,}\b", 0, 1),
]

FINDINGS = "array<struct<start:bigint,kind_rank:int,end:bigint,kind:string>>"
LEDGER = f"blob string, rules string, findings {FINDINGS}"


def spans(text: Column, rank: int, kind: str, pattern: str, group: int, least: int) -> Column:
    """Leftmost non-overlapping matches of ``pattern`` with their places in characters; those that are too short go.

    The places follow from the lengths of the matches and of the pieces between them. They are added up in blocks of
    about the square root of their number, as each step copies what its block has found so far.
    """
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.transform(F.split(text, pattern, -1), lambda x: F.length(x))
    nothing = F.expr("array()").cast(FINDINGS)
    size = lambda x: x.gap + F.coalesce(F.length(x.match), F.lit(0))

    def within(block: Column, start: Column) -> Column:
        return F.aggregate(
            block, F.struct(start.alias("at"), nothing.alias("found")),
            lambda done, x: F.struct(
                (done.at + size(x)).alias("at"),
                F.when(F.length(F.regexp_extract(x.match, pattern, group)) >= least, F.concat(done.found, F.array(F.struct(
                    (done.at + x.gap).alias("start"), F.lit(rank).alias("kind_rank"), (done.at + size(x)).alias("end"), F.lit(kind).alias("kind"))))).otherwise(done.found).alias("found"),
            ),
            lambda done: done.found,
        )

    def in_blocks(pieces: Column) -> Column:
        many = F.ceil(F.sqrt(F.size(pieces))).cast("int")
        return F.transform(F.sequence(F.lit(1), F.size(pieces), many), lambda first: F.slice(pieces, first, many))

    # The array of one element names the pieces, so that they are computed once and not for each block.
    blocks = F.transform(F.array(F.arrays_zip(gaps.alias("gap"), matches.alias("match"))), in_blocks)[0]
    walked = F.aggregate(
        blocks, F.struct(F.lit(0).cast("long").alias("at"), nothing.alias("found")),
        lambda done, block: F.struct(
            F.aggregate(block, done.at, lambda at, x: at + size(x)).alias("at"), F.concat(done.found, within(block, done.at)).alias("found")),
        lambda done: done.found,
    )
    return F.when(text.rlike(pattern), walked).otherwise(nothing)


def scan_versions(
    versions: DataFrame, path: str, text: str, ledger: str, rules: list[tuple] = BASE_RULES + MORE_RULES,
) -> DataFrame:
    """``path`` of every row of ``versions`` with ``blob``, the address of its ``text``, and ``findings`` in order of place.

    ``ledger`` is a folder that this function adds to; it may not exist yet. Contents that were scanned under other
    ``rules`` are scanned anew. A missing text is an empty one; a missing path stays missing, and
    repeated rows stay repeated.
    """
    spark = versions.sparkSession
    rules_version = hashlib.sha256(repr([tuple(rule) for rule in rules]).encode()).hexdigest()
    contents = versions.select(F.col(path).alias("path"), F.coalesce(F.col(text), F.lit("")).alias("content")).withColumn("blob", F.sha2("content", 256))
    addresses = materialize(contents.select("path", "blob"), f"{new_run_dir(spark, 'secrets')}/addresses")

    spark.createDataFrame([], LEDGER).write.mode("append").parquet(ledger)
    known = spark.read.schema(LEDGER).parquet(ledger).where(F.col("rules") == rules_version)
    unseen = addresses.groupBy("blob").agg(F.min("path").alias("first_path")).join(known.select("blob"), "blob", "left_anti")
    # A content is read at one of its paths; a row delivered twice is read twice and noted once. The path in the key deals the copies of a frequent content to different tasks.
    to_scan = contents.join(
        unseen.withColumnRenamed("blob", "unseen").hint("shuffle_hash"), F.col("path").eqNullSafe(F.col("first_path")) & (F.col("blob") == F.col("unseen")))
    found = F.sort_array(F.flatten(F.array(*[spans(F.col("content"), k, *rule) for k, rule in enumerate(rules)])))
    to_scan.select("blob", F.lit(rules_version).alias("rules"), found.alias("findings")).dropDuplicates(["blob"]).write.mode("append").parquet(ledger)

    known = spark.read.schema(LEDGER).parquet(ledger).where((F.col("rules") == rules_version) & (F.size("findings") > 0))
    nothing = F.expr("array()").cast(FINDINGS)
    return (
        addresses.join(known.select("blob", "findings").dropDuplicates(["blob"]), "blob", "left")
        .select(F.col("path").alias(path), "blob", F.coalesce("findings", nothing).alias("findings"))
    )


def as_text(findings: Column) -> Column:
    """``kind:start:end`` of each finding, comma-joined."""
    return F.array_join(F.transform(findings, lambda x: F.concat_ws(":", x.kind, x.start.cast("string"), x.end.cast("string"))), ",")


def count_of(kind: str) -> Column:
    return F.size(F.filter("findings", lambda x: x.kind == kind)).cast("long")


def document_secrets(spark: SparkSession, sf_dir: str, ledger: str | None = None) -> DataFrame:
    """Secrets in every document: counts by kind, a digest of what the base rules found, and all spans.

    ``ledger`` keeps what is known from earlier runs; without one every distinct content is scanned.
    """
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    scanned = scan_versions(docs, "doc_id", "text", ledger or f"{new_run_dir(spark, 'secrets')}/ledger")
    base = F.filter("findings", lambda x: x.kind_rank < len(BASE_RULES))
    return scanned.select(
        "doc_id",
        *[count_of(kind).alias(f"n_{kind}") for kind, *_ in BASE_RULES],
        F.sha2(as_text(base), 256).alias("base_sha256"), as_text(F.col("findings")).alias("spans"), "blob",
    )
