"""Sales totals stored at every level of date, product and sales associate, so that reports read them without calculating."""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.operators.lookup import lookup_join
from salesmart.operators.storage import materialize
from salesmart.operators.tasks import dealt_out
from salesmart.plans.analytics import measures
from salesmart.plans.facts import associate_names

#: Per dimension: its levels from the whole to the finest, with the columns that each groups by.
LEVELS = {
    "date_level": {"all": [], "fiscal_year": ["fiscal_year"], "fiscal_quarter": ["fiscal_year", "quarter_fiscal_year"]},
    "product_level": {"all": [], "style": ["product_style"], "product": ["product_style", "product_key"]},
    "associate_level": {"all": [], "associate": ["last_name_key", "first_name_key"]},
}
FINEST = [c for levels in LEVELS.values() for c in list(levels.values())[-1]]


def store_totals(fact: DataFrame, dim_date: DataFrame, dim_product: DataFrame, dim_sales_associate: DataFrame, path: str, tasks: int) -> None:
    """Write quantity, gross discount and profit for each combination of levels; columns that a level doesn't group by are null.

    Each combination gets a folder of its own, so that a report that filters on levels reads just that. The fact is summed to
    the finest levels, in ``tasks`` tasks; every other combination comes from the stored one that is a level finer in one
    dimension. Rows without an associate form groups of their own at the level ``associate``.
    """
    rows = lookup_join(fact, dim_date.select("date_key", "fiscal_year", "quarter_fiscal_year"), "date_key")
    rows = lookup_join(rows, dim_product.select("product_key", "product_style"), "product_key")
    rows = lookup_join(rows, associate_names(dim_sales_associate).drop("sales_year"), "sales_associate_key", "left")
    stored = {}
    for choice in itertools.product(*(reversed(levels) for levels in LEVELS.values())):  # a finer combination comes first
        columns = [c for levels, level in zip(LEVELS.values(), choice) for c in levels[level]]
        dealt = dealt_out(stored[finer(choice)], *columns) if stored else rows.repartition(tasks, *columns)
        totals = dealt.withColumns({c: F.lit(None).cast(dealt.schema[c].dataType) for c in FINEST if c not in columns}).groupBy(*FINEST).agg(*measures())
        stored[choice] = materialize(totals, "/".join([path, *(f"{dimension}={level}" for dimension, level in zip(LEVELS, choice))]))


def finer(choice: tuple) -> tuple:
    """The combination that is a level finer in the first dimension where there is one: dates leave the fewest rows to sum."""
    for i, levels in enumerate(map(list, LEVELS.values())):
        if choice[i] != levels[-1]:
            return (*choice[:i], levels[levels.index(choice[i]) + 1], *choice[i + 1:])
    raise ValueError(f"nothing is finer than {choice}")
