"""Load parameters shared by the warehouse jobs."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass


@dataclass(frozen=True)
class LoadParams:
    """Calendar range and load time of one warehouse build.

    ``start`` and ``end`` bound the date dimension (both inclusive).  ``as_of``
    replaces the wall clock: it stamps row versions and ends the
    days-on-the-market count of products still on sale, so that a rebuild on
    the same inputs is reproducible.
    """

    start: dt.date = dt.date(2019, 1, 1)
    end: dt.date = dt.date(2024, 12, 31)
    as_of: dt.datetime = dt.datetime(2025, 1, 1)
    fiscal_start_month: int = 6
    cycle_years: int = 3
