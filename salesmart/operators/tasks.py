"""Dealing stored rows out to tasks by their number.

Partitions after a shuffle are as many as the session says, or as large as adaptive execution makes them, which for
narrow rows is millions. Steps that hold a key for every row, as counting duplicates does, take bounded tasks instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

#: Rows that one task gets, on average.
ROWS_PER_TASK = 500_000


def dealt_out(df: DataFrame, *columns: str) -> DataFrame:
    """``df`` with rows that are equal in ``columns`` in one partition, or as it is if one task can take all its rows.

    ``df`` is counted, which is cheap for stored tables.
    """
    tasks = -(-df.count() // ROWS_PER_TASK)
    return df.repartition(tasks, *columns) if tasks > 1 else df
