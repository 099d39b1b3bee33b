"""The product-rating staging table: every rating from the review table and the files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions.expressions import RATING
from salesmart.operators.lookup import lookup_join
from salesmart.sources.rating_files import parse_rating_csv, parse_rating_json
from salesmart.sources.tables import Sources, distinct_rows

SOURCE_REVIEW, SOURCE_CSV, SOURCE_JSON = "review", "csv", "json"


def staged_ratings(sources: Sources, with_source: bool = False) -> DataFrame:
    """All ratings as a bag: one row per review, per accepted CSV line and per accepted JSON element.

    Ratings of unknown products are kept; the product dimension ignores them.
    With ``with_source`` a ``source`` column tells where each rating came from.
    """
    reviews = distinct_rows(sources.product_review, "product_review", ["product_id", "rating"])
    parts = [
        (reviews, SOURCE_REVIEW),
        (parse_rating_csv(sources.rating_csv_files), SOURCE_CSV),
        (parse_rating_json(sources.rating_json_files), SOURCE_JSON),
    ]
    frames = []
    for df, name in parts:
        cols = [F.col("product_id").cast("bigint").alias("product_id"), F.col("rating").cast(RATING).alias("rating")]
        if with_source:
            cols.append(F.lit(name).alias("source"))
        frames.append(df.select(*cols))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def dated_ratings(sources: Sources) -> DataFrame:
    """The staged ratings with the time each was given: a review's date, or its file's first arrival.

    File arrivals are one row per file name, so they join the parsed ratings
    through a size-checked lookup rather than a shuffle of the ratings.
    """
    reviews = distinct_rows(sources.product_review, "product_review", ["product_id", "rating", "review_date"])
    parts = [reviews.select("product_id", "rating", F.col("review_date").alias("rated_at"))]
    for files, parse in ((sources.rating_csv_files, parse_rating_csv), (sources.rating_json_files, parse_rating_json)):
        arrivals = files.groupBy("file_name").agg(F.min("received_at").alias("rated_at"))
        parts.append(lookup_join(parse(files), arrivals, "file_name").select("product_id", "rating", "rated_at"))
    out = None
    for df in parts:
        df = df.select(
            F.col("product_id").cast("bigint").alias("product_id"),
            F.col("rating").cast(RATING).alias("rating"),
            F.col("rated_at").cast("timestamp_ntz").alias("rated_at"),
        )
        out = df if out is None else out.unionByName(df)
    return out
