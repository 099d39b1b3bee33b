"""Changes between two warehouse releases, and words of review comments."""

from __future__ import annotations

import threading
from decimal import Decimal

from salesmart import jobs
from salesmart.plans.releases import MATCHED_BY, row_changes
from salesmart.plans import warehouse as W
from salesmart.plans.reviews import review_words_by_rating
from salesmart.sources.tables import SCHEMAS, Sources

ASSOCIATE = "last_name string, first_name string, commission string, sales_year int, total_sales int"


def test_rows_match_by_name_and_null_equals_null(spark):
    old = spark.createDataFrame([("Ng", "Al", "1%", 2020, 5), ("Öz", "Al", "1%", 2020, 5), (None, "B", "1%", 2020, None), ("C", "C", "1%", 2020, None)], ASSOCIATE)
    new = spark.createDataFrame([("NG ", "al", "1%", 2020, 5), ("Oz", "Al", "1%", 2020, 5), (None, "B", "1%", 2020, None), ("C", "C", "1%", 2020, 0)], ASSOCIATE)
    found = row_changes(old, new, MATCHED_BY["dim_sales_associate"]).collect()
    assert sorted((r.change, r.old and r.old.last_name, r.new and r.new.last_name) for r in found) == [("added", None, "Oz"), ("changed", "C", "C"), ("removed", "Öz", None)]
    assert row_changes(old.limit(0), new.limit(0), MATCHED_BY["dim_sales_associate"]).count() == 0


def test_both_releases_load_side_by_side(spark, data_root, monkeypatch):
    both, build = threading.Barrier(2, timeout=60), W.build_warehouse

    def build_once_both_began(*args):
        both.wait()
        return build(*args)

    monkeypatch.setattr(W, "build_warehouse", build_once_both_began)
    assert jobs.compare_warehouse_releases(spark, f"{data_root}/sf0.001").count() > 0


def test_changed_rows_are_kept_with_old_and_new_values(spark, data_root):
    counts = {(r.table_name, r.change): r.row_count for r in jobs.compare_warehouse_releases(spark, f"{data_root}/sf0.001").collect()}
    for name in MATCHED_BY:
        rows = W.published(spark, name, "salesmart_changes").collect()
        for change in ("added", "removed", "changed"):
            assert counts.get((name, change), 0) == sum(r.change == change for r in rows)
        assert all((r.old is None) == (r.change == "added") and (r.new is None) == (r.change == "removed") and r.old != r.new for r in rows)


def test_words_of_reviews(spark, data_root):
    columns = {c: None for c in ("reviewer_name", "review_date", "modified_date")}
    made_up = [  # comments made up for the test
        (1, 1, "4.0", "Good, GOOD brakes"), (1, 1, "4.0", "Good, GOOD brakes"), (2, 1, "1.5", "bäd-brakes2go \U00010400"), (3, 1, "5.0", "..."),
        (4, 1, "1.0", None), (5, 9, "1.0", "unknown product"), (6, 2, "2.0", ""),
    ]
    rows = [{"product_review_id": i, "product_id": p, "rating": Decimal(r), "comments": c, **columns} for i, p, r, c in made_up]
    product = spark.createDataFrame([(1, "W "), (2, None)], "product_id bigint, style string")
    sources = Sources.from_dir(spark, f"{data_root}/sf0.001").replace(product=product, product_review=spark.createDataFrame(rows, SCHEMAS["product_review"]))
    found = {r.word: (r.product_style, r.reviews, str(r.average_rating), str(r.rating_difference)) for r in review_words_by_rating(sources).collect()}
    assert found == {  # the style's mean is 3.5
        "good": ("Women", 1, "4.00", "0.50"), "brakes": ("Women", 2, "2.75", "-0.75"), "bäd": ("Women", 1, "1.50", "-2.00"),
        "go": ("Women", 1, "1.50", "-2.00"), "\U00010428": ("Women", 1, "1.50", "-2.00"),
    }
