"""Publishing keeps tables of one run together, and users can bring their own rating files and calendar."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from salesmart import jobs
from salesmart.operators.storage import materialize, new_run_dir
from salesmart.params import LoadParams
from salesmart.plans import warehouse as W
from salesmart.sources import rating_files as RF


def _tables(spark, value: int) -> dict:
    """Two one-row tables that say which run made them."""
    run = new_run_dir(spark, "publication-test")
    for name in ("one", "two"):
        materialize(spark.range(1).select(F.lit(value).alias("run")), f"{run}/{name}")
    return {name: f"{run}/{name}" for name in ("one", "two")}


def test_a_stop_while_publishing_never_mixes_runs(spark, monkeypatch):
    read = lambda: [W.published(spark, name, "salesmart_stop").first().run for name in ("one", "two")]
    W.publish(spark, _tables(spark, 1), "salesmart_stop")
    assert read() == [1, 1]

    def stop(spark, view, path):
        raise KeyboardInterrupt

    second = _tables(spark, 2)
    with monkeypatch.context() as stopped:
        stopped.setattr(W, "point_view", stop)
        with pytest.raises(KeyboardInterrupt):
            W.publish(spark, second, "salesmart_stop")
    assert read() == [2, 2]
    W.publish(spark, second, "salesmart_stop")
    assert read() == [2, 2] and spark.table("salesmart_stop.one").first().run == 2


def test_publishing_one_table_keeps_the_others(spark):
    W.publish(spark, _tables(spark, 1), "salesmart_partial")
    W.publish(spark, {"two": _tables(spark, 2)["two"]}, "salesmart_partial")
    assert [W.published(spark, name, "salesmart_partial").first().run for name in ("one", "two")] == [1, 2]


def test_loads_of_one_dimension_leave_the_published_fact_alone(spark, data_root):
    data = f"{data_root}/sf0.001"
    jobs.load_fact_sale(spark, data)
    before = W.release(spark)
    jobs.load_dim_sales_associate(spark, data)
    jobs.load_dim_product(spark, data)
    assert W.release(spark) == before
    left_out = {r.reason: r.lines for r in W.published(spark, "fact_load_report").select("reason", "lines").collect()}
    assert sum(left_out.values()) == spark.read.parquet(f"{data}/sales_order_detail.parquet").select("sales_order_detail_id").distinct().count()


def test_rating_files_from_a_folder(spark, tmp_path):
    (tmp_path / "late").mkdir()
    text = "survey;x\nproduct;rating\n7;4.5\n8;bad\n"  # made up for the test
    (tmp_path / "late" / "ratings_2024-01-05.csv").write_text(text)
    (tmp_path / "notes.txt").write_text("no ratings")
    files = RF.delivered_files(spark, str(tmp_path), "csv")
    assert [(r.file_name, r.content) for r in files.select("file_name", "content").collect()] == [("late/ratings_2024-01-05.csv", text)]
    assert files.where("received_at is null").count() == 0
    assert RF.rating_csv_rejects(files).count() >= 1
    assert RF.delivered_files(spark, str(tmp_path), "json").count() == 0


def test_the_calendar_is_a_parameter(spark, data_root):
    year = LoadParams(start=dt.date(2022, 1, 1), end=dt.date(2022, 12, 31))
    days = jobs.daily_sales(spark, f"{data_root}/sf0.001", params=year)
    assert {r[0] for r in days.select(F.year("date")).distinct().collect()} == {2022}
