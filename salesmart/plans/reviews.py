"""What customers write: words of review comments and the ratings that they go with."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions import expressions as X
from salesmart.sources.tables import Sources, distinct_rows


def words_of(text: str) -> F.Column:
    """The different words of a text column: longest runs of letters, in lower case."""
    return F.array_distinct(F.transform(F.filter(F.split(text, r"\P{L}+"), lambda w: w != ""), F.lower))


def review_words_by_rating(sources: Sources) -> DataFrame:
    """Per product style and word: reviews that hold it, their mean rating, and how far that lies from the style's mean.

    Reviews without a comment or with an unknown product don't count; a comment without any word counts in the
    style's mean. A word below 0 goes with poorer ratings than the style has. Both figures are rounded once, half up.
    """
    products = distinct_rows(sources.product, "product", ["style"]).select("product_id", X.style_label("style").alias("product_style"))
    commented = sources.product_review.where("comments IS NOT NULL")
    tenths = F.sum(X.rating_tenths("rating"))

    def styled(*columns: str) -> DataFrame:
        return distinct_rows(commented, "product_review", ["product_id", "rating", *columns]).join(products, "product_id")

    styles = styled().groupBy("product_style").agg(F.count("rating").alias("style_reviews"), tenths.alias("style_tenths"))
    words = styled("comments").select("product_style", "rating", F.explode(words_of("comments")).alias("word"))
    found = words.groupBy("product_style", "word").agg(F.count("rating").alias("reviews"), tenths.alias("tenths"))
    wide = lambda name: F.col(name).cast("decimal(19,0)")
    # In hundredths: 10 * (tenths / reviews - style_tenths / style_reviews), over the common denominator.
    above, below = wide("tenths") * wide("style_reviews") - wide("style_tenths") * wide("reviews"), wide("reviews") * wide("style_reviews")
    return (
        found.join(F.broadcast(styles), "product_style")  # one row for each of the four style labels
        .withColumns({"above": above.cast("decimal(36,0)"), "below": below.cast("decimal(36,0)")})
        .select(
            "product_style", "word", "reviews", X.mean_rating("tenths", "reviews").alias("average_rating"),
            F.expr("CAST(sign(above) * ((20 * abs(above) + below) div (2 * below)) / 100 AS DECIMAL(4,2))").alias("rating_difference"),
        )
    )
