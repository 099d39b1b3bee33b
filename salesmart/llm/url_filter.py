"""URL filter: lists of URLs and of site rules, looked up through a blocked Bloom filter and an exact join.

The Bloom filter is small enough to be sent to every task. What passes it is joined with the list itself, which
removes the false positives. A URL's canonical form is its key in a list of URLs. For rules it has a few keys: each
ending of its host at a dot with each beginning of its path that is as long as some rule's.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Blocks of 64 bits in the filter. It has one for each four keys, and at most 2**24: 128 MB sent to every executor, enough
#: for 67 million keys. With more keys it lets more through, which the exact join removes.
MOST_BLOCKS = 1 << 24

#: Blocks that are sent together as one row.
BLOCKS_IN_A_ROW = 64

#: Bits set for each key, all in one block.
BITS = 4


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z lower-cased; else empty."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def host_endings(host: Column) -> Column:
    """``a.b.c`` gives ``a.b.c``, ``b.c`` and ``c``."""
    labels = F.split(host, r"\.", -1)
    return F.transform(F.sequence(F.lit(1), F.size(labels)), lambda k: F.array_join(F.slice(labels, k, F.size(labels)), "."))


def canonical(host: Column, path: Column) -> Column:
    """Host and path without slashes at the end: the same for all queries and anchors of a page."""
    return F.concat(host, F.rtrim(path, F.lit("/")))


def key_bits(key: Column) -> Column:
    """The bits that a key sets within its block, from hashes other than the one that chooses the block."""
    bits = [F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(F.xxhash64(key, F.lit(k)), F.lit(64)).cast("int")) for k in range(BITS)]
    return reduce(lambda a, b: a.bitwiseOR(b), bits)


def possibly_listed(keys: DataFrame, listed: DataFrame, most_blocks: int = MOST_BLOCKS) -> DataFrame:
    """The rows of ``keys`` whose ``key`` passes a blocked Bloom filter of the keys of ``listed``: all that are listed and few others."""
    spark = listed.sparkSession
    blocks = min(most_blocks, max(1, -(-listed.count() // 4)))
    block = F.pmod(F.xxhash64("key"), F.lit(blocks))
    row, place = (block / BLOCKS_IN_A_ROW).cast("long"), F.pmod(block, F.lit(BLOCKS_IN_A_ROW)).cast("int")
    every = spark.range(blocks).select(F.col("id").alias("block"), F.lit(0).cast("long").alias("bits"))
    filled = listed.select(block.alias("block"), key_bits(F.col("key")).alias("bits")).union(every).groupBy("block").agg(F.bit_or("bits").alias("bits"))
    rows = filled.groupBy((F.col("block") / BLOCKS_IN_A_ROW).cast("long").alias("bloom_row")).agg(F.sort_array(F.collect_list(F.struct("block", "bits"))).bits.alias("bloom_bits"))
    own = key_bits(F.col("key"))
    return keys.withColumn("bloom_row", row).join(F.broadcast(rows), "bloom_row").where(F.get("bloom_bits", place).bitwiseAND(own) == own).drop("bloom_row", "bloom_bits")


def look_up(keys: DataFrame, listed: DataFrame) -> DataFrame:
    """The rows of ``keys`` whose ``key`` is listed, with the columns of ``listed``, which has each ``key`` once."""
    return possibly_listed(keys, listed).join(listed, "key")


def judge_urls(pages: DataFrame, rules: DataFrame, blocked: DataFrame) -> DataFrame:
    """``pages`` with host, path, rule and verdict of its ``url``; columns of these names are replaced.

    ``rules`` has host, path and verdict. A rule fits its host and all subdomains where the path starts with the
    rule's; of several the longest wins, then the one with the longer host. ``rule`` is its host and path. Rules
    listed twice with different verdicts block. Where none fits, ``rule`` is null and the URL is blocked if its
    canonical form is that of a ``url`` of ``blocked``, else allowed. A missing url, or one without ``://``, has
    an empty host and path, fits no rule and is allowed.
    """
    parts = {"host": host_of(F.col("url")), "path": path_of(F.col("url"))}
    pages = pages.drop(*parts, "rule", "verdict").withColumns(parts)
    urls = pages.select("host", "path").where("host != ''").distinct()

    rules = rules.groupBy(F.struct(F.lower("host").alias("host"), F.coalesce("path", F.lit("")).alias("path")).alias("key")).agg(F.max("verdict").alias("verdict"))
    lengths = sorted(x[0] for x in rules.select(F.length("key.path")).distinct().collect())  # as many as a URL has characters at most
    beginnings = F.filter(F.array(*[F.lit(n) for n in lengths or [0]]), lambda n: n <= F.length("path"))
    keys = urls.withColumn("ending", F.explode(host_endings(F.col("host")))).withColumn("n", F.explode(beginnings)).select(
        "host", "path", F.struct(F.col("ending").alias("host"), F.substr("path", F.lit(1), F.col("n")).alias("path")).alias("key"))
    fits = F.struct((F.length("key.host") + F.length("key.path")).alias("size"), F.length("key.host").alias("host_size"), "key", "verdict")
    by_rule = look_up(keys, rules).groupBy("host", "path").agg(F.max(fits).alias("best")).select(
        "host", "path", F.concat("best.key.host", "best.key.path").alias("rule"), "best.verdict")

    listed = blocked.select(canonical(host_of(F.col("url")), path_of(F.col("url"))).alias("key")).where("key != ''").distinct()
    by_list = look_up(urls.withColumn("key", canonical(F.col("host"), F.col("path"))), listed).select("host", "path", F.lit("block").alias("listed"))
    return (
        pages.join(by_rule, ["host", "path"], "left").join(by_list, ["host", "path"], "left")
        .withColumn("verdict", F.coalesce("verdict", "listed", F.lit("allow"))).drop("listed")
    )
