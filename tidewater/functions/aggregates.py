"""Table aggregates written by users: functions that give several rows for each group, called from SQL.

The function sees a group as its distinct values in ascending order, each with how often it occurs. Counting them is
an ordinary aggregate with partial results, so a busy group is counted by many tasks, and what reaches the
function grows with the distinct values only.
"""

from __future__ import annotations

from typing import Any, Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def register_table_aggregate(spark: SparkSession, name: str, function: Callable[[list[tuple[Any, int]]], Iterable[tuple]],
                             key: str, columns: str) -> None:
    """Register ``function`` for SQL as ``name(TABLE(counts) PARTITION BY <key> ORDER BY value)``.

    ``counts`` is a table as :func:`value_counts` makes it. ``key`` declares the group's column, such as
    ``id string``, and ``columns`` those of the rows that ``function`` gives for the list of a group's ``(value, n)``.
    """
    column = key.split()[0]

    class TableAggregate:
        def __init__(self):
            self.group, self.counted = None, []

        def eval(self, row):
            self.group = row[column]
            self.counted.append((row["value"], row["n"]))

        def terminate(self):
            for found in function(self.counted) if self.counted else ():
                yield (self.group, *found)

    spark.udtf.register(name, F.udtf(TableAggregate, returnType=f"{key}, {columns}"))


def value_counts(rows: DataFrame, key: str, value: str) -> DataFrame:
    """``(key, value, n)``: how often each value that isn't null occurs in each group."""
    return rows.where(F.col(value).isNotNull()).groupBy(key, F.col(value).alias("value")).agg(F.count("*").alias("n"))


def quantiles(*percents: int) -> Callable[[list[tuple[Any, int]]], Iterable[tuple[int, Any]]]:
    """For each percentage the smallest value that at least so many percent of the values don't exceed."""
    def found(counted: list[tuple[Any, int]]) -> Iterable[tuple[int, Any]]:
        total = sum(n for _, n in counted)
        for percent in percents:
            upto = 0
            for value, n in counted:
                upto += n
                if upto * 100 >= percent * total:
                    yield percent, value
                    break

    return found
