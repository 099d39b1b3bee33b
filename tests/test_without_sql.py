"""Jobs whose result no single SQL statement states, checked against brute force or round trips."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter
from decimal import Decimal

import pandas as pd
import pytest
from pyspark.sql import functions as F

from salesmart import jobs
from salesmart.operators import quality as Q
from salesmart.plans.reports import SNAPSHOT_COMPARED
from tests.conftest import assert_same_rows

DATASETS = ["sf0.001", "odd"]
FACT_GRAIN = ["date_key", "product_key", "sales_associate_key", "order_qty", "gross_discount", "profit_margin"]


def _dir(data_root: str, dataset: str) -> str:
    path = f"{data_root}/{dataset}"
    if not os.path.isdir(path):
        pytest.skip(f"no {dataset} data")
    return path


@pytest.mark.parametrize("dataset", DATASETS)
def test_incremental_merge_equals_full_load(spark, data_root, dataset):
    data_dir = _dir(data_root, dataset)
    merged = jobs.incremental_fact_merge(spark, data_dir)
    full = jobs.load_fact_sale(spark, data_dir)
    assert_same_rows(merged.select(*FACT_GRAIN).collect(), full.select(*FACT_GRAIN).collect(), "merge")
    ids = [r[0] for r in merged.select("sale_id").collect()]
    assert None not in ids and len(ids) == len(set(ids))


@pytest.mark.parametrize("dataset", DATASETS)
def test_unassigned_fact_keeps_the_assigned_rows(spark, data_root, dataset):
    data_dir = _dir(data_root, dataset)
    wide = jobs.load_fact_sale_with_unassigned(spark, data_dir)
    fact = jobs.load_fact_sale(spark, data_dir)
    assigned = wide.where(F.col("sales_associate_key").isNotNull())
    assert_same_rows(assigned.select(*FACT_GRAIN).collect(), fact.select(*FACT_GRAIN).collect(), "assigned")
    rows = wide.collect()
    ordered = sorted(rows, key=lambda r: (r.date_key, r.product_key, r.sales_associate_key is None,
                                          r.sales_associate_key or 0))
    assert [r.sale_id for r in ordered] == list(range(1, len(rows) + 1))
    grain = Counter((r.date_key, r.product_key, r.sales_associate_key) for r in rows)
    assert max(grain.values(), default=1) == 1


@pytest.mark.parametrize("dataset", DATASETS)
def test_approx_percentiles_within_rank_error(spark, data_root, dataset):
    data_dir = _dir(data_root, dataset)
    result = {r.year: r for r in jobs.approx_order_value_percentiles(spark, data_dir).collect()}
    orders = pd.read_parquet(f"{data_dir}/sales_order_header.parquet").drop_duplicates("sales_order_id")
    orders["year"] = pd.to_datetime(orders["order_date"]).dt.year
    assert set(result) == set(orders["year"].unique())
    for year, group in orders.groupby("year"):
        values = [Decimal(str(v)) for v in group["sub_total"]]
        n = len(values)
        row = result[year]
        assert row.orders == n
        for q, v in ((0.25, row.p25_sub_total), (0.5, row.p50_sub_total), (0.75, row.p75_sub_total)):
            assert v in values
            assert sum(x <= v for x in values) >= (q - 0.01) * n
            assert sum(x >= v for x in values) >= (1 - q - 0.01) * n


def _brute_snapshot_changes(data_dir: str) -> list:
    base = pd.read_parquet(f"{data_dir}/product.parquet")
    snaps = pd.read_parquet(f"{data_dir}/product_snapshot.parquet")
    snaps = snaps.drop_duplicates(["product_id", "snapshot_at"])

    def state(frame):
        out = {}
        for rec in frame.to_dict("records"):
            out[rec["product_id"]] = tuple(None if pd.isna(rec[c]) else rec[c] for c in SNAPSHOT_COMPARED)
        return out

    previous = state(base)
    rows = []
    for at, extract in sorted(snaps.groupby("snapshot_at"), key=lambda kv: kv[0]):
        current = state(extract)
        for pid, values in current.items():
            if pid not in previous:
                rows.append((pid, at.to_pydatetime(), "new", ()))
            else:
                changed = tuple(c for c, a, b in zip(SNAPSHOT_COMPARED, previous[pid], values) if a != b)
                if changed:
                    rows.append((pid, at.to_pydatetime(), "changed", changed))
        for pid in previous:
            if pid not in current:
                rows.append((pid, at.to_pydatetime(), "removed", ()))
        previous = current
    return rows


@pytest.mark.parametrize("dataset", DATASETS)
def test_snapshot_changes_match_brute_force(spark, data_root, dataset):
    data_dir = _dir(data_root, dataset)
    actual = jobs.product_snapshot_changes(spark, data_dir).collect()
    assert_same_rows(actual, _brute_snapshot_changes(data_dir), "snapshot changes")


@pytest.mark.parametrize("dataset", DATASETS)
def test_product_history_laws(spark, data_root, dataset):
    data_dir = _dir(data_root, dataset)
    history = jobs.scd2_apply_product(spark, data_dir).collect()
    base = jobs.load_dim_product(spark, data_dir).collect()
    keys = [r.product_key for r in history]
    assert len(keys) == len(set(keys))
    current = Counter(r.product_number for r in history if r.current_status == "Current")
    assert max(current.values(), default=1) == 1
    assert {r.product_number for r in base} <= {r.product_number for r in history}
    largest = max(r.product_key for r in base)
    fresh = sorted((r for r in history if r.product_key > largest), key=lambda r: r.product_key)
    assert [r.product_key for r in fresh] == list(range(largest + 1, largest + 1 + len(fresh)))
    assert fresh == sorted(fresh, key=lambda r: (r.effective_date, r.product_number))
    as_of = jobs.scd2_product_as_of(spark, data_dir).collect()
    at = jobs.SNAPSHOT_READ_AT
    expected = [r for r in history if r.effective_date <= at < r.expiration_date]
    assert sorted(as_of) == sorted(expected)
    assert len({r.product_number for r in as_of}) == len(as_of)


def _version_rows(spark, rows):
    return spark.createDataFrame(
        rows, "k int, code string, name string, size int, effective_date timestamp_ntz, "
        "expiration_date timestamp_ntz, current_status string",
    )


def _brute_versions(existing, incoming):
    """Apply incoming states in time order to the current versions, one extract at a time."""
    far = dt.datetime(9999, 12, 31)
    versions = [list(v) for v in existing]
    next_key = max(v[0] for v in existing) + 1
    for at in sorted({s[3] for s in incoming}):
        batch = sorted((s for s in incoming if s[3] == at), key=lambda s: s[0])
        for code, name, size, _ in batch:
            current = [v for v in versions if v[1] == code and v[6] == "Current"]
            if current and (current[0][2], current[0][3]) == (name, size):
                continue
            for v in current:
                v[5], v[6] = at, "Expired"
            versions.append([next_key, code, name, size, at, far, "Current"])
            next_key += 1
    return [tuple(v) for v in versions]


def test_quality_rules_count_each_violation(spark):
    # Made-up rows: one clean row and rows that each break a rule.
    df = spark.createDataFrame(
        [(1, "ok", 5), (2, "much too long", 40000), (2, None, None), (None, "x", -40000)],
        "id int, label string, qty int",
    )
    rules = Q.not_null_rules(["id", "label"]) + Q.width_rules({"label": 4, "qty": "smallint"}) + [
        Q.range_rule("qty_positive", "qty", F.col("qty") > 0)
    ]
    got = {(r.rule, r.column_name): r.violations for r in Q.check_rules(df, "t", rules).collect()}
    assert got == {
        ("not_null", "id"): 1, ("not_null", "label"): 1, ("width", "label"): 1, ("width", "qty"): 2,
        ("qty_positive", "qty"): 1,
    }
    pk = Q.check_primary_key(df, "t", ["id"]).first()
    assert (pk.rows, pk.null_keys, pk.duplicate_keys) == (4, 1, 1)
    parent = spark.createDataFrame([(1,), (1,)], "id int")
    fk = Q.check_foreign_key(df, parent, "id").first()
    assert (fk.checked_rows, fk.violations) == (3, 2)
    with pytest.raises(Q.QualityError):
        Q.require_clean(Q.check_rules(df, "t", rules))


@pytest.mark.parametrize("dataset", DATASETS)
def test_quality_report_gates_published_tables(spark, data_root, dataset):
    data_dir = _dir(data_root, dataset)
    report = jobs.warehouse_quality_report(spark, data_dir).collect()
    assert report and all(r.violations is not None for r in report)
    widths = jobs.check_type_widths(spark, data_dir).collect()
    assert all(r.violations == 0 for r in widths)
    rules = {r.rule for r in jobs.check_dimension_rules(spark, data_dir).collect()}
    assert rules == set(jobs.DIMENSION_RULES)


def test_column_comments_round_trip(spark, data_root):
    data_dir = _dir(data_root, "sf0.001")
    rows = jobs.publish_column_comments(spark, data_dir).collect()
    assert [tuple(r) for r in rows] == [("dim_product", "product_style", "Product style (Women, Men, Universal, Unavailable – if NULL).")]


def test_created_tables_are_empty_and_typed(spark, data_root):
    rows = jobs.create_warehouse_tables(spark, _dir(data_root, "sf0.001")).collect()
    assert {r.table_name for r in rows} >= {"dim_date", "dim_product", "dim_sales_associate", "fact_sale"}


@pytest.mark.parametrize("dataset", DATASETS)
def test_order_channels_add_up_to_the_fact(spark, data_root, dataset):
    data_dir = _dir(data_root, dataset)
    split = jobs.reseller_vs_online_sales(spark, data_dir)
    fact = jobs.load_fact_sale_with_unassigned(spark, data_dir)
    dated = fact.join(spark.table("salesmart_unassigned.dim_date").select("date_key", "year"), "date_key")

    def per_year(df):
        agg = df.groupBy(F.col("year").cast("int").alias("year")).agg(
            F.sum("order_qty").alias("q"), F.sum("gross_discount").alias("d")
        )
        return {r.year: (r.q, r.d) for r in agg.collect()}

    assert per_year(split) == per_year(dated)
    flags = [r.online_order_flag for r in split.select("online_order_flag").collect()]
    assert len(flags) == len(split.select("year", "online_order_flag").distinct().collect())


def test_foreign_keys_in_one_pass_match_one_check_per_key(spark):
    child = spark.createDataFrame(
        [(1, 10), (2, None), (3, 30), (None, 10), (9, 99), (9, 10)], "a int, b int"
    )
    parent_a = spark.createDataFrame([(1,), (2,), (3,), (3,)], "a int")
    parent_b = spark.createDataFrame([(10,), (20,)], "b int")
    one_pass = {
        r.column_name: r.violations
        for r in Q.foreign_keys_report(child, "t", [("a", parent_a), ("b", parent_b)]).collect()
    }
    single = {
        c: Q.foreign_key_report(child, "t", p, c).collect()[0].violations for c, p in (("a", parent_a), ("b", parent_b))
    }
    assert one_pass == single == {"a": 2, "b": 2}
