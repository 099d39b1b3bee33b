"""Every job compared row by row with independently written DuckDB SQL over the same files."""

from __future__ import annotations

import pytest

from salesmart import jobs
from salesmart.plans.reference_sql import BY_QUERY
from tests.conftest import assert_same_rows, duckdb_rows

NAMES = sorted(BY_QUERY)


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_job_matches_reference_sql(spark, data_root, name, dataset):
    import os

    data_dir = f"{data_root}/{dataset}"
    if not os.path.isdir(data_dir):
        pytest.skip(f"no {dataset} data")
    actual = getattr(jobs, name)(spark, data_dir).collect()
    expected = duckdb_rows(data_dir, BY_QUERY[name])
    assert_same_rows(actual, expected, name)
