"""Ingest of delivered rating files.

Each delivered file arrives as one row ``(file_name, received_at, content)``
holding the whole file as text.  A file delivered more than once counts once.

CSV files: the first two lines are a preamble and are skipped whatever they
hold.  Every further line must be exactly two ``;``-separated fields which,
after trimming blanks, are an integer product id and a decimal rating with a
point as separator that fits ``decimal(2,1)`` exactly.  JSON files: the
content is one array; every element needs ``ProductID`` and
``Evaluation.Score`` (case-sensitive names), given as numbers or quoted
numbers.  Zero errors are allowed: one bad line or element rejects the whole
file.

Whether a file is accepted is decided inside its own row with higher-order
array functions (``forall`` over the parsed lines), so neither acceptance nor
rejection needs a shuffle or a per-file aggregate; rows are exploded only
afterwards.  Leaves of JSON elements are read as text and converted to the
declared types, so quoted and unquoted values give equal results.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.functions.expressions import RATING, fits_integer, fits_rating

PREAMBLE_LINES = 2
FIELD_SEPARATOR = ";"

#: Scheme and host before the path in a URI.
SCHEME = r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?"

CSV_RATING_SCHEMA = "file_name string, line_number int, product_id bigint, rating decimal(2,1)"
CSV_REJECT_SCHEMA = "file_name string, line_number int, line string"
JSON_RATING_SCHEMA = "file_name string, position int, product_id bigint, rating decimal(2,1)"
JSON_REJECT_SCHEMA = "file_name string, position int"


def name_below(folder: str) -> Column:
    """Path of the file that a row was read from, relative to the absolute path or URI ``folder``."""
    root = re.sub("/+", "/", re.sub(SCHEME, "", folder)).rstrip("/")
    if not folder or root[:1] not in ("", "/"):
        raise ValueError(f"not an absolute path: {folder!r}")
    path = F.regexp_replace(F.col("_metadata.file_path"), SCHEME, "")
    decoded = F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))  # a plus sign in a path is no blank
    return F.substr(decoded, F.lit(len(root) + 2))


def delivered_files(spark: SparkSession, folder: str, suffix: str) -> DataFrame:
    """The files below ``folder`` whose names end in ``.suffix``, as rows (file_name, received_at, content).

    ``file_name`` is the path below the folder, so files of the same name in two folders stay apart.
    """
    files = spark.read.text(folder, wholetext=True, recursiveFileLookup=True, pathGlobFilter=f"*.{suffix}")
    return files.select(
        name_below(folder).alias("file_name"),
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("received_at"),
        F.col("value").alias("content"),
    )


def distinct_files(files: DataFrame) -> DataFrame:
    """One row per file name, with its number of deliveries and earliest arrival.

    The partial aggregate collapses repeated deliveries inside each task before
    the shuffle, so a file delivered very often costs one row per task.
    """
    return files.groupBy("file_name").agg(
        F.first("content", ignorenulls=True).alias("content"),
        F.min("received_at").alias("received_at"),
        F.count(F.lit(1)).alias("deliveries"),
    )


# ---------------------------------------------------------------- CSV


def _csv_lines(content: Column) -> Column:
    """Lines of a file, newline terminators removed (a final newline ends the last line)."""
    return F.split(F.regexp_replace(content, r"\n\z", ""), "\n")


def _csv_fields(line: Column) -> Column:
    return F.split(line, FIELD_SEPARATOR)


def csv_line_is_valid(line: Column) -> Column:
    """The data-line rule for rating CSV files."""
    fields = _csv_fields(line)
    pid, rating = (F.trim(F.get(fields, F.lit(k))) for k in (0, 1))
    return (F.size(fields) == 2) & F.coalesce(fits_integer(pid) & fits_rating(rating), F.lit(False))


def csv_values(line: Column) -> list[Column]:
    """Product id and rating of a data line; null where the line doesn't hold them."""
    fields = _csv_fields(line)
    return [F.trim(F.get(fields, F.lit(0))).try_cast("bigint").alias("product_id"), F.trim(F.get(fields, F.lit(1))).try_cast(RATING).alias("rating")]


def survey_date(file_name: Column) -> Column:
    """The date written in a path as year/month/day; null for a path without a valid date."""
    return F.try_to_date(F.regexp_replace(F.regexp_extract(file_name, r"[0-9]{4}/[0-9]{2}/[0-9]{2}", 0), "/", "-"))


def _with_csv_verdict(files: DataFrame) -> DataFrame:
    lines = _csv_lines(F.col("content"))
    data_lines = F.slice(lines, PREAMBLE_LINES + 1, F.greatest(F.size(lines), F.lit(1)))
    return files.withColumn("_lines", lines).withColumn(
        "accepted", F.forall(data_lines, csv_line_is_valid)
    )


def csv_file_verdicts(files: DataFrame) -> DataFrame:
    """Per distinct CSV file: accepted flag and number of data lines."""
    f = _with_csv_verdict(distinct_files(files))
    n_data = F.greatest(F.size("_lines") - PREAMBLE_LINES, F.lit(0))
    return f.select(
        "file_name", "received_at", "deliveries", "accepted",
        F.when(F.col("accepted"), n_data).otherwise(F.lit(0)).cast("bigint").alias("ratings"),
    )


def _csv_exploded(files: DataFrame, accepted: bool, dedupe: bool = True) -> DataFrame:
    f = _with_csv_verdict(distinct_files(files) if dedupe else files).where(F.col("accepted") == F.lit(accepted))
    return f.select("file_name", F.posexplode("_lines").alias("_pos", "line")).where(
        F.col("_pos") >= PREAMBLE_LINES
    ).withColumn("line_number", (F.col("_pos") + 1).cast("int"))


def parse_rating_csv(files: DataFrame, dedupe: bool = True) -> DataFrame:
    """One typed row per data line of each accepted CSV file.

    ``dedupe=False`` parses the rows as given (one row per file already, as in a
    de-duplicated stream); every step is then row-local.
    """
    return _csv_exploded(files, accepted=True, dedupe=dedupe).select("file_name", "line_number", *csv_values(F.col("line")))


def rating_csv_rejects(files: DataFrame, dedupe: bool = True) -> DataFrame:
    """The malformed data lines of rejected CSV files, the load's error output."""
    lines = _csv_exploded(files, accepted=False, dedupe=dedupe)
    return lines.where(~csv_line_is_valid(F.col("line"))).select("file_name", "line_number", "line")


# ---------------------------------------------------------------- JSON


def _json_elements(content: Column) -> Column:
    """Elements of the document's array, each kept as its JSON text and reduced to two text leaves."""
    elements = F.from_json(content, "array<string>")
    return F.transform(
        elements,
        lambda e: F.struct(
            F.get_json_object(e, "$.ProductID").alias("pid"),
            F.get_json_object(e, "$.Evaluation.Score").alias("score"),
        ),
    )


def json_element_is_valid(element: Column) -> Column:
    pid, score = F.trim(element["pid"]), F.trim(element["score"])
    return F.coalesce(fits_integer(pid) & fits_rating(score), F.lit(False))


def _with_json_verdict(files: DataFrame) -> DataFrame:
    elements = _json_elements(F.col("content"))
    return files.withColumn("_elements", elements).withColumn(
        "accepted", F.coalesce(F.forall("_elements", json_element_is_valid), F.lit(False))
    )


def json_file_verdicts(files: DataFrame) -> DataFrame:
    """Per distinct JSON file: accepted flag and number of elements."""
    f = _with_json_verdict(distinct_files(files))
    return f.select(
        "file_name", "received_at", "deliveries", "accepted",
        F.when(F.col("accepted"), F.size("_elements")).otherwise(F.lit(0)).cast("bigint").alias("ratings"),
    )


def parse_rating_json(files: DataFrame, dedupe: bool = True) -> DataFrame:
    """One typed row per element of each accepted JSON file; position is 1-based."""
    f = _with_json_verdict(distinct_files(files) if dedupe else files).where(F.col("accepted"))
    e = f.select("file_name", F.posexplode("_elements").alias("_pos", "e"))
    return e.select(
        "file_name",
        (F.col("_pos") + 1).cast("int").alias("position"),
        F.trim(F.col("e.pid")).cast("bigint").alias("product_id"),
        F.trim(F.col("e.score")).cast(RATING).alias("rating"),
    )


def rating_json_rejects(files: DataFrame, dedupe: bool = True) -> DataFrame:
    """The invalid elements of rejected JSON files.

    A document that is not a JSON array at all is reported once with position 0.
    """
    f = _with_json_verdict(distinct_files(files) if dedupe else files).where(~F.col("accepted"))
    unreadable = f.where(F.col("_elements").isNull()).select(
        "file_name", F.lit(0).cast("int").alias("position")
    )
    e = f.where(F.col("_elements").isNotNull()).select(
        "file_name", F.posexplode("_elements").alias("_pos", "e")
    )
    bad = e.where(~json_element_is_valid(F.col("e"))).select(
        "file_name", (F.col("_pos") + 1).cast("int").alias("position")
    )
    return bad.unionByName(unreadable)
